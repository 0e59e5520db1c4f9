-- Rows kept per (30 s window, community) under a 30 s watermark over 3 s arrival triggers.
WITH r AS (SELECT *, epoch_us(arrived_at) // 3000000 AS trig, epoch_us(ts) // 30000000 AS idx FROM posts),
t AS (SELECT trig, max(epoch_us(ts)) AS mx FROM r GROUP BY trig),
w AS (SELECT trig, max(mx) OVER (ORDER BY trig ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000 AS wm FROM t)
SELECT make_timestamp(idx * 30000000) AS window_start, make_timestamp((idx + 1) * 30000000) AS window_end,
       community, count(*)::BIGINT AS count
FROM r JOIN w USING (trig)
WHERE wm IS NULL OR (idx + 1) * 30000000 > wm
GROUP BY idx, community
