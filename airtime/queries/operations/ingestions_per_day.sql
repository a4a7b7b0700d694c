SELECT timezone('UTC', ingested_at)::DATE AS dia, count(*) AS ingeridos
FROM ingestion_state
WHERE status = 'INGESTED' AND ingested_at IS NOT NULL
GROUP BY dia
