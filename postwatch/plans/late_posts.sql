-- Rows dropped as late under a 30 s watermark over 3 s arrival triggers, with that watermark.
WITH r AS (SELECT *, epoch_us(arrived_at) // 3000000 AS trig, epoch_us(ts) // 30000000 AS idx FROM posts),
t AS (SELECT trig, max(epoch_us(ts)) AS mx FROM r GROUP BY trig),
w AS (SELECT trig, max(mx) OVER (ORDER BY trig ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000 AS wm FROM t)
SELECT id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at, community,
       make_timestamp(wm) AS watermark
FROM r JOIN w USING (trig)
WHERE wm IS NOT NULL AND (idx + 1) * 30000000 <= wm
