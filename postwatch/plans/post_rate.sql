-- Posts per 3 s window, every window from the first post's to the last post's.
WITH b AS (SELECT min(epoch_us(ts) // 3000000) AS lo, max(epoch_us(ts) // 3000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 3000000 AS idx, count(*) AS n FROM posts GROUP BY 1)
SELECT make_timestamp(g.idx * 3000000) AS window_start,
       make_timestamp((g.idx + 1) * 3000000) AS window_end,
       coalesce(c.n, 0)::BIGINT AS count,
       3::INTEGER AS duration
FROM g LEFT JOIN c USING (idx)
