WITH placed AS (
  SELECT e.video_id, channel_id, dominio, position
  FROM feed_entries e
  JOIN (SELECT channel_id, max(polled_at) AS polled_at FROM feed_pages GROUP BY 1) USING (channel_id, polled_at)
  JOIN channels USING (channel_id)
  LEFT JOIN channel_watermark USING (channel_id)
  WHERE ativo IS NOT FALSE AND page_no IN (1, 2) AND e.video_id IS NOT NULL
    AND published_at >= TIMESTAMPTZ '2025-03-17 00:00:00Z' - INTERVAL 720 HOUR
    AND (last_published_at IS NULL OR published_at > last_published_at)
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY position) <= coalesce(max_videos_por_ciclo, 5)
)
SELECT video_id, channel_id, dominio, min(position) AS position, published_at, title
FROM placed JOIN video_metadata USING (video_id, channel_id)
WHERE live_broadcast_content NOT IN ('live', 'upcoming')
GROUP BY ALL
