SELECT video_id, captures, capture_id, lang, fetched_at, n_segments
FROM (SELECT video_id, count(DISTINCT capture_id) AS captures FROM transcripts GROUP BY video_id)
LEFT JOIN chosen_captures USING (video_id)
