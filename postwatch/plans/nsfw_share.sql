-- NSFW posts against all posts per 30 s window, every window of the range.
WITH b AS (SELECT min(epoch_us(ts) // 30000000) AS lo, max(epoch_us(ts) // 30000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 30000000 AS idx, count(*) FILTER (WHERE nsfw) AS v, count(*) AS t FROM posts GROUP BY 1)
SELECT make_timestamp(g.idx * 30000000) AS window_start, make_timestamp((g.idx + 1) * 30000000) AS window_end,
       coalesce(v, 0)::BIGINT AS value, coalesce(t, 0)::BIGINT AS total,
       CASE WHEN coalesce(t, 0) = 0 THEN NULL ELSE v::DOUBLE / t END AS share
FROM g LEFT JOIN c USING (idx)
