WITH changes AS (
  SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step FROM (SELECT DISTINCT * FROM state_changes)
), known AS (
  SELECT *, 0 AS step FROM ingestion_state
  UNION ALL BY NAME
  (SELECT video_id, channel_id, dominio, published_at, title, kind AS status, 0 AS transcript_len,
          changed_at AS discovered_at, 0 AS attempts, step
   FROM changes ANTI JOIN ingestion_state USING (video_id)
   WHERE kind = 'DISCOVERED' AND channel_id IS NOT NULL AND dominio IS NOT NULL
   QUALIFY step = min(step) OVER (PARTITION BY video_id))
), effective AS (
  SELECT c.*, count(*) OVER (PARTITION BY video_id) AS outcomes
  FROM changes c JOIN known k USING (video_id)
  WHERE kind IN ('INGESTED', 'FAILED') AND c.step > k.step
), latest AS (
  SELECT * FROM effective QUALIFY step = max(step) OVER (PARTITION BY video_id)
), success AS (
  SELECT * FROM effective WHERE kind = 'INGESTED' QUALIFY step = max(step) OVER (PARTITION BY video_id)
)
SELECT k.* EXCLUDE (step) REPLACE (
  coalesce(l.kind, k.status) AS status,
  if(s.step IS NULL, k.content_hash, s.content_hash) AS content_hash,
  if(s.step IS NULL, k.transcript_len, s.transcript_len) AS transcript_len,
  coalesce(s.changed_at, k.ingested_at) AS ingested_at,
  CASE WHEN l.kind IS NULL THEN k.error WHEN l.kind = 'FAILED' THEN left(l.error, 300) END AS error,
  if(l.kind IS NULL, k.attempts, coalesce(k.attempts, 0) + l.outcomes)::INT AS attempts)
FROM known k LEFT JOIN latest l USING (video_id) LEFT JOIN success s USING (video_id)
