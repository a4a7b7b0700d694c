SELECT channel_id, greatest(last_published_at, newest) AS last_published_at,
       coalesce(run_at, last_run_at) AS last_run_at,
       if(ingeridos IS NULL, videos_total, coalesce(videos_total, 0) + ingeridos) AS videos_total
FROM channel_watermark
FULL JOIN (SELECT channel_id, run_at, max(published_at) AS newest, count(*) FILTER (outcome = 'ingested') AS ingeridos
           FROM cycle_decisions GROUP BY ALL HAVING ingeridos > 0) USING (channel_id)
