-- One row per id from its earliest capture: captured_at, then position, then capture_id.
SELECT id, make_timestamp(epoch_us(ts)) AS ts, community, nsfw, title, author, self_text,
       make_timestamp(epoch_us(captured_at)) AS first_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at, position, capture_id) AS rn
  FROM listing_captures) WHERE rn = 1
