SELECT dominio, pais, sum(duration) / 60 AS minutes,
       sum(duration) / sum(sum(duration)) OVER (PARTITION BY dominio) AS share
FROM segment_mentions
GROUP BY dominio, pais
