-- The mentions per country of each channel that has at least twenty.
SELECT channel_id, pais, count(*) AS mencoes
FROM segment_mentions
GROUP BY channel_id, pais
QUALIFY sum(count(*)) OVER (PARTITION BY channel_id) >= 20
