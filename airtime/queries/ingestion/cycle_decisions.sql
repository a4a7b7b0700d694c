-- The videos that the cycle discovers, with their outcomes.
SELECT d.*, TIMESTAMPTZ '2025-03-17 00:00:00Z' AS run_at, coalesce(outcome, 'no_caption') AS outcome,
       content_hash, transcript_len, coalesce(breach, 'sem legenda') AS error
FROM discover_videos d
LEFT JOIN caption_outcomes USING (video_id)
LEFT JOIN (SELECT video_id,
                  first('contract check on ' || field || ': segment ' || ordem ORDER BY ordem, field DESC) AS breach
           FROM contract_violations SEMI JOIN chosen_captures USING (capture_id)
           GROUP BY video_id) USING (video_id)
