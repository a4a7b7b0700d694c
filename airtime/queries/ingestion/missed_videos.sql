SELECT l.channel_id, video_id, l.published_at, status,
       CASE WHEN l.published_at <= last_published_at THEN 'behind_watermark'
            WHEN l.published_at < TIMESTAMPTZ '2025-03-17 00:00:00Z' - INTERVAL 720 HOUR THEN 'outside_window'
       END AS reason
FROM (SELECT channel_id, video_id, max(published_at) AS published_at
      FROM feed_entries JOIN channels USING (channel_id)
      WHERE ativo IS NOT FALSE AND video_id IS NOT NULL AND published_at IS NOT NULL
      GROUP BY ALL) l
LEFT JOIN channel_watermark USING (channel_id)
LEFT JOIN ingestion_state USING (video_id)
WHERE status IS DISTINCT FROM 'INGESTED' AND reason IS NOT NULL
