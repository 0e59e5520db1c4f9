-- Each coarse 3 s count placed in the gauge ranges 0-50, 50-80, 80-100 and 100+.
WITH b AS (SELECT min(epoch_us(ts) // 3000000) AS lo, max(epoch_us(ts) // 3000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 3000000 AS idx, count(*) AS n FROM posts GROUP BY 1)
SELECT make_timestamp(g.idx * 3000000) AS window_start, make_timestamp((g.idx + 1) * 3000000) AS window_end,
       coalesce(c.n, 0)::BIGINT AS count,
       CASE WHEN coalesce(c.n, 0) < 50 THEN '0-50' WHEN c.n < 80 THEN '50-80' WHEN c.n < 100 THEN '80-100' ELSE '100+' END AS band
FROM g LEFT JOIN c USING (idx)
