SELECT channel_id,
       CASE WHEN last_published_at IS NULL AND newest_ingested IS NOT NULL THEN 'no_watermark'
            WHEN last_published_at < newest_ingested THEN 'behind'
            WHEN coalesce(videos_total, 0) < videos_ingested THEN 'undercounted' END AS issue,
       last_published_at, newest_ingested, videos_total, videos_ingested
FROM (SELECT channel_id, max(published_at) AS newest_ingested, count(*) AS videos_ingested
      FROM ingestion_state WHERE ingested_at IS NOT NULL GROUP BY channel_id)
LEFT JOIN channel_watermark USING (channel_id)
WHERE issue IS NOT NULL
