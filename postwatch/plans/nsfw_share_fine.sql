-- NSFW posts against all posts per 3 s window holding posts.
SELECT make_timestamp((epoch_us(ts) // 3000000) * 3000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3000000 + 1) * 3000000) AS window_end,
       (count(*) FILTER (WHERE nsfw))::BIGINT AS value, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE nsfw))::DOUBLE / count(*) AS share
FROM posts GROUP BY 1, 2
