SELECT timezone('UTC', changed_at)::DATE AS dia, count(DISTINCT change_id) FILTER (kind = 'INGESTED') AS ingeridos,
       count(DISTINCT change_id) FILTER (kind = 'FAILED') AS falhas
FROM state_changes
WHERE kind IN ('INGESTED', 'FAILED')
GROUP BY dia
