WITH ingested AS (SELECT video_id FROM caption_outcomes WHERE outcome = 'ingested')
SELECT * FROM silver_build SEMI JOIN ingested USING (video_id)
UNION ALL
SELECT * FROM silver_current ANTI JOIN ingested USING (video_id)
