SELECT dominio, row_number() OVER (PARTITION BY dominio ORDER BY mencoes_juntos DESC, pais_a, pais_b)::INT AS position,
       a.pais_pt AS label_a, b.pais_pt AS label_b, mencoes_juntos
FROM gold_cooccurrence JOIN country_labels a ON a.pais = pais_a JOIN country_labels b ON b.pais = pais_b
QUALIFY position <= 20
