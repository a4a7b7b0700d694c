SELECT channel_id, dt, count(DISTINCT capture_id) AS videos,
       count(DISTINCT capture_id) FILTER (rejected) AS rejected_videos,
       count(*) AS rows_read,
       count(*) FILTER (rejected) AS rows_rejected,
       count(*) FILTER (NOT rejected AND texto_limpo = '') AS rows_quarantined,
       count(*) FILTER (NOT rejected AND texto_limpo <> '') AS rows_promoted
FROM chosen_captures JOIN raw_segments USING (capture_id)
GROUP BY channel_id, dt
