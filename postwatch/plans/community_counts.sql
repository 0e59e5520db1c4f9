-- Posts per (30 s window, community).
SELECT make_timestamp((epoch_us(ts) // 30000000) * 30000000) AS window_start,
       make_timestamp((epoch_us(ts) // 30000000 + 1) * 30000000) AS window_end,
       community, count(*)::BIGINT AS count
FROM posts GROUP BY 1, 2, 3
