-- Posts per 60 s window of arrived_at, every minute of the arrival range.
WITH b AS (SELECT min(epoch_us(arrived_at) // 60000000) AS lo, max(epoch_us(arrived_at) // 60000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(arrived_at) // 60000000 AS idx, count(*) AS n FROM posts GROUP BY 1)
SELECT make_timestamp(g.idx * 60000000) AS window_start,
       make_timestamp((g.idx + 1) * 60000000) AS window_end,
       coalesce(c.n, 0)::BIGINT AS count,
       strftime(make_timestamp((g.idx + 1) * 60000000), '%H:%M') AS time
FROM g LEFT JOIN c USING (idx)
