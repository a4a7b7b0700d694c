WITH compared AS (
  SELECT video_id, status, transcript_len, coalesce(n_rows, 0) AS silver_rows, coalesce(n_copies, 0) AS copies
  FROM (SELECT video_id, count(*) AS n_rows FROM silver_current GROUP BY video_id)
  JOIN (SELECT video_id, count(DISTINCT (dominio, dt)) AS n_copies FROM silver_segments GROUP BY 1) USING (video_id)
  FULL JOIN ingestion_state USING (video_id)
)
SELECT video_id,
       CASE WHEN status IS NULL THEN 'no_state'
            WHEN silver_rows = 0 AND transcript_len > 0 THEN 'no_silver'
            WHEN silver_rows > 0 AND status <> 'INGESTED' THEN 'not_marked'
            WHEN silver_rows <> coalesce(transcript_len, 0) THEN 'length_differs'
            WHEN copies > 1 THEN 'stale_copies' END AS issue,
       status, transcript_len, silver_rows, copies
FROM compared
WHERE issue IS NOT NULL
