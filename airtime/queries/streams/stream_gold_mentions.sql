SELECT dominio, pais, count(*) AS mencoes, sum(duration) / 60 AS minutes FROM segment_mentions GROUP BY ALL
