SELECT channel_id, TIMESTAMPTZ '2025-03-17 00:00:00Z' AS run_at, nome AS canal, c.dominio,
       count(video_id) AS descobertos,
       count(*) FILTER (outcome = 'ingested') AS ingeridos,
       count(*) FILTER (outcome = 'unchanged') AS pulados,
       count(*) FILTER (outcome IN ('no_caption', 'rejected')) AS falhas
FROM channels c LEFT JOIN cycle_decisions USING (channel_id)
WHERE ativo IS NOT FALSE
GROUP BY channel_id, nome, c.dominio
