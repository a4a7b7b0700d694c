SELECT video_id, c.content_hash,
       CASE WHEN c.capture_id IS NULL THEN 'no_caption'
            WHEN s.status = 'INGESTED' AND s.content_hash = c.content_hash THEN 'unchanged'
            WHEN c.rejected THEN 'rejected'
            ELSE 'ingested' END AS outcome,
       CASE WHEN outcome = 'ingested' THEN coalesce(kept, 0)::INT END AS transcript_len
FROM (SELECT DISTINCT video_id FROM transcripts)
LEFT JOIN chosen_captures c USING (video_id)
LEFT JOIN ingestion_state s USING (video_id)
LEFT JOIN (SELECT video_id, count(*) AS kept FROM silver_build GROUP BY video_id) USING (video_id)
