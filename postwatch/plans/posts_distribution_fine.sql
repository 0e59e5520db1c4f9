-- How many communities had exactly n posts per 3 s window.
WITH c AS (SELECT epoch_us(ts) // 3000000 AS idx, community, count(*) AS n FROM posts GROUP BY 1, 2)
SELECT make_timestamp(idx * 3000000) AS window_start, make_timestamp((idx + 1) * 3000000) AS window_end,
       n::BIGINT AS n_posts,
       CASE WHEN n = 1 THEN 'R''s with 1 Post' ELSE 'R''s with ' || n || 'Posts' END AS label,
       count(*)::BIGINT AS count
FROM c GROUP BY idx, n
