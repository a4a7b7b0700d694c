SELECT *, row_number() OVER (PARTITION BY dominio ORDER BY mencoes, pais_ingles, pais_pt)::INT AS position
FROM (SELECT dominio, pais_ingles, pais_pt, sum(mencoes)::BIGINT AS mencoes
      FROM gold_mentions JOIN country_labels USING (pais)
      WHERE pais_ingles IS NOT NULL
      GROUP BY ALL)
