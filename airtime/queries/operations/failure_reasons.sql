SELECT dominio, if(error IS NULL, 'unknown', split_part(error, ':', 1)) AS reason, count(*) AS videos,
       count(DISTINCT channel_id) AS channels, coalesce(sum(attempts), 0)::BIGINT AS attempts,
       count(*) / any_value(domain_videos) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY dominio) AS domain_videos FROM ingestion_state)
WHERE status = 'FAILED'
GROUP BY dominio, reason
