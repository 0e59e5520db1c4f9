-- How many communities had exactly n SFW posts per 30 s window.
WITH c AS (SELECT epoch_us(ts) // 30000000 AS idx, community, count(*) AS n FROM posts WHERE NOT nsfw GROUP BY 1, 2)
SELECT make_timestamp(idx * 30000000) AS window_start, make_timestamp((idx + 1) * 30000000) AS window_end,
       n::BIGINT AS n_posts,
       CASE WHEN n = 1 THEN 'SR''s with 1 Post' ELSE 'SR''s with ' || n || 'Posts' END AS label,
       count(*)::BIGINT AS count
FROM c GROUP BY idx, n
