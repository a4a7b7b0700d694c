WITH known AS (
  SELECT * FROM ingestion_state
  UNION ALL BY NAME
  SELECT video_id, channel_id, dominio, published_at, title, 'DISCOVERED' AS status, 0 AS transcript_len,
         run_at AS discovered_at, 0 AS attempts
  FROM cycle_decisions ANTI JOIN ingestion_state USING (video_id)
)
SELECT k.* REPLACE (
  CASE WHEN outcome IS NULL THEN k.status WHEN outcome = 'ingested' THEN 'INGESTED' ELSE 'FAILED' END AS status,
  if(outcome = 'ingested', d.content_hash, k.content_hash) AS content_hash,
  if(outcome = 'ingested', d.transcript_len, k.transcript_len) AS transcript_len,
  if(outcome = 'ingested', d.run_at, k.ingested_at) AS ingested_at,
  CASE WHEN outcome IS NULL THEN k.error WHEN outcome <> 'ingested' THEN d.error END AS error,
  if(outcome IS NULL, k.attempts, coalesce(k.attempts, 0) + 1) AS attempts)
FROM known k LEFT JOIN cycle_decisions d ON d.video_id = k.video_id AND outcome <> 'unchanged'
