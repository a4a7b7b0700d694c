SELECT capture_id, ordem, 'text' AS field, video_id FROM raw_segments WHERE text IS NULL
UNION ALL
SELECT capture_id, ordem, 'start', video_id FROM raw_segments
WHERE texto_limpo <> '' AND (start IS NULL OR isnan(start) OR start < 0)
UNION ALL
SELECT capture_id, ordem, 'duration', video_id FROM raw_segments
WHERE texto_limpo <> '' AND (duration IS NULL OR isnan(duration) OR duration <= 0)
