WITH flagged AS (
  SELECT *, content_hash IS DISTINCT FROM lag(content_hash)
              OVER (PARTITION BY video_id, lang ORDER BY fetched_at, capture_id) AS opens
  FROM usable_captures WHERE content_hash IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY video_id, lang ORDER BY fetched_at, capture_id)::INT AS version
  FROM flagged
)
SELECT video_id, lang, version, content_hash, count(*) AS captures, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY video_id, lang ORDER BY version) AS valid_to
FROM numbered
GROUP BY video_id, lang, version, content_hash
