SELECT p.*, mencoes_juntos / (a.mencoes + b.mencoes - mencoes_juntos) AS jaccard,
       mencoes_juntos * n / (a.mencoes * b.mencoes) AS lift
FROM gold_cooccurrence p
JOIN (SELECT dominio, count(*) AS n FROM on_topic_segments GROUP BY dominio) USING (dominio)
JOIN gold_mentions a ON a.dominio = p.dominio AND a.pais = pais_a
JOIN gold_mentions b ON b.dominio = p.dominio AND b.pais = pais_b
