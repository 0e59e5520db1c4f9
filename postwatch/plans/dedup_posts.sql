-- One row per id: earliest arrived_at, then nsfw false first, title, author, self_text (nulls first).
SELECT id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at, community, nsfw, title, author, self_text FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, nsfw, title NULLS FIRST,
                                author NULLS FIRST, self_text NULLS FIRST, ts, community) AS rn
  FROM posts) WHERE rn = 1
