-- Posts per NSFW label per 30 s window.
SELECT make_timestamp((epoch_us(ts) // 30000000) * 30000000) AS window_start,
       make_timestamp((epoch_us(ts) // 30000000 + 1) * 30000000) AS window_end,
       CASE WHEN nsfw THEN 'NSFW' ELSE 'NOT_NSFW' END AS label, count(*)::BIGINT AS count
FROM posts GROUP BY 1, 2, 3
