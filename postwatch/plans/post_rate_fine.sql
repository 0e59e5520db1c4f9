-- Posts per 3 s window holding posts.
SELECT make_timestamp((epoch_us(ts) // 3000000) * 3000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3000000 + 1) * 3000000) AS window_end,
       count(*)::BIGINT AS count,
       3::INTEGER AS duration
FROM posts GROUP BY 1, 2
