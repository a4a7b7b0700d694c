-- The co-occurrence table with each pair in both directions.
SELECT dominio, pais_a AS pais, pais_b AS partner, mencoes_juntos FROM gold_cooccurrence
UNION ALL
SELECT dominio, pais_b, pais_a, mencoes_juntos FROM gold_cooccurrence
