-- Fine mentions per 3 s window packed into one list, count descending then community ascending.
WITH c AS (SELECT epoch_us(ts) // 3000000 AS idx, community, count(*) AS n FROM posts GROUP BY 1, 2),
rows AS (
  SELECT idx, community, n FROM c WHERE n >= 2
  UNION ALL
  SELECT idx, '__Others__', count(*) FROM c WHERE n = 1 GROUP BY idx
)
SELECT make_timestamp(idx * 3000000) AS window_start, make_timestamp((idx + 1) * 3000000) AS window_end,
       list({'community': community, 'count': n::BIGINT} ORDER BY n DESC, community ASC) AS data
FROM rows GROUP BY idx
