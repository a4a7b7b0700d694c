SELECT window_start, pais, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels
FROM (SELECT to_timestamp((epoch_us(fetched_at) // 43200000000 - unnest([0, 1])) * 43200) AS window_start,
             pais, video_id, channel_id
      FROM usable_captures JOIN raw_segments USING (capture_id, video_id)
      JOIN countries ON pais <> '' AND contains(' ' || texto_limpo || ' ', ' ' || pais || ' '))
GROUP BY ALL
