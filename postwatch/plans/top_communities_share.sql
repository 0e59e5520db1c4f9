-- Top five named communities per coarse window with their share of the window's SFW posts.
WITH b AS (SELECT min(epoch_us(ts) // 30000000) AS lo, max(epoch_us(ts) // 30000000) AS hi FROM posts),
g AS (SELECT unnest(generate_series(lo, hi)) AS idx FROM b),
c AS (SELECT epoch_us(ts) // 30000000 AS idx, community, count(*) AS n FROM posts WHERE NOT nsfw GROUP BY 1, 2),
m AS (
  SELECT idx, community, n FROM c WHERE n >= 2
  UNION ALL
  SELECT g.idx, '__OTHERS__', (SELECT count(*) FROM c WHERE c.idx = g.idx AND c.n = 1) FROM g
),
r AS (SELECT idx, community, n,
             row_number() OVER (PARTITION BY idx ORDER BY n DESC, community ASC) AS position
      FROM m WHERE community <> '__OTHERS__'),
w AS (SELECT epoch_us(ts) // 30000000 AS idx, count(*) AS wp FROM posts WHERE NOT nsfw GROUP BY 1)
SELECT make_timestamp(r.idx * 30000000) AS window_start, make_timestamp((r.idx + 1) * 30000000) AS window_end,
       community, n::BIGINT AS count, position::INTEGER AS position, wp::BIGINT AS window_posts,
       n::DOUBLE / wp AS share
FROM r JOIN w USING (idx) WHERE position <= 5
