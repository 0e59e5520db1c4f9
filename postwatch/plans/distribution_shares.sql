-- Each distribution row's share of the window's communities with SFW posts.
WITH c AS (SELECT epoch_us(ts) // 30000000 AS idx, community, count(*) AS n FROM posts WHERE NOT nsfw GROUP BY 1, 2),
d AS (SELECT idx, n, count(*) AS k FROM c GROUP BY idx, n)
SELECT make_timestamp(idx * 30000000) AS window_start, make_timestamp((idx + 1) * 30000000) AS window_end,
       n::BIGINT AS n_posts,
       CASE WHEN n = 1 THEN 'SR''s with 1 Post' ELSE 'SR''s with ' || n || 'Posts' END AS label,
       k::BIGINT AS count, k::DOUBLE / sum(k) OVER (PARTITION BY idx) AS share
FROM d
