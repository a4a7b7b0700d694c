SELECT dominio, pais_a, pais_b, termo, count(*) AS segments, count(*) / mencoes_juntos AS share
FROM segment_pairs JOIN segment_terms USING (video_id, ordem) JOIN gold_cooccurrence USING (dominio, pais_a, pais_b)
GROUP BY dominio, pais_a, pais_b, termo, mencoes_juntos
