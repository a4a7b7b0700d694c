SELECT dominio, day, count(*) AS videos, count(*) FILTER (latency < 86400) AS within_24h,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(latency) AS max_seconds
FROM (SELECT dominio, timezone('UTC', published_at)::DATE AS day,
             floor((epoch_us(ingested_at) - epoch_us(published_at)) / 1e6)::BIGINT AS latency
      FROM ingestion_state WHERE status = 'INGESTED')
WHERE latency IS NOT NULL
GROUP BY dominio, day
