SELECT video_id, first_seen_at, captured_at,
       CASE WHEN captured_at IS NULL THEN 'missing'
            WHEN captured_at < first_seen_at + INTERVAL 24 HOUR THEN 'on_time'
            ELSE 'late' END AS verdict
FROM (SELECT video_id, min(polled_at) AS first_seen_at FROM feed_entries WHERE video_id IS NOT NULL GROUP BY video_id)
LEFT JOIN (SELECT video_id, min(fetched_at) AS captured_at FROM usable_captures GROUP BY video_id) USING (video_id)
