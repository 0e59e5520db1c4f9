-- Posts and NSFW posts per (hour, community).
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       community, count(*)::BIGINT AS posts, (count(*) FILTER (WHERE nsfw))::BIGINT AS nsfw_posts
FROM posts GROUP BY 1, 2, 3
