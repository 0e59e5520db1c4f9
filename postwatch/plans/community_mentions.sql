-- SFW posts per community per 30 s; one-post communities folded into __OTHERS__, present in every window.
WITH b AS (SELECT min(epoch_us(ts) // 30000000) AS lo, max(epoch_us(ts) // 30000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 30000000 AS idx, community, count(*) AS n FROM posts WHERE NOT nsfw GROUP BY 1, 2),
rows AS (
  SELECT idx, community, n FROM c WHERE n >= 2
  UNION ALL
  SELECT g.idx, '__OTHERS__', (SELECT count(*) FROM c WHERE c.idx = g.idx AND c.n = 1) FROM g
)
SELECT make_timestamp(idx * 30000000) AS window_start, make_timestamp((idx + 1) * 30000000) AS window_end,
       community, n::BIGINT AS count
FROM rows
