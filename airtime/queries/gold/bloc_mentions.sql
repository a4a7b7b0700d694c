SELECT dominio, bloco, sum(mencoes)::BIGINT AS mencoes,
       100 * sum(mencoes) / sum(sum(mencoes)) OVER (PARTITION BY dominio) AS "percent"
FROM gold_mentions JOIN country_labels USING (pais)
GROUP BY dominio, bloco
