-- The ten busiest 3 s windows, count descending then window start ascending.
WITH c AS (SELECT epoch_us(ts) // 3000000 AS idx, count(*) AS n FROM posts GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, idx ASC))::INTEGER AS position,
       make_timestamp(idx * 3000000) AS window_start, make_timestamp((idx + 1) * 3000000) AS window_end,
       n::BIGINT AS count
FROM c ORDER BY n DESC, idx ASC LIMIT 10
