SELECT *, view_minutes / nullif(sum(view_minutes) OVER (PARTITION BY dominio), 0) AS share
FROM (SELECT dominio, pais, count(DISTINCT video_id) AS videos,
             count(DISTINCT video_id) FILTER (view_count > 0) AS viewed_videos,
             sum(duration * coalesce(view_count, 0)) / 60 AS view_minutes
      FROM segment_mentions LEFT JOIN video_metadata USING (video_id)
      GROUP BY ALL)
