SELECT dominio, pais, termo, count(*) AS segments, count(*) / mencoes AS share
FROM segment_mentions JOIN segment_terms USING (video_id, ordem) JOIN gold_mentions USING (dominio, pais)
GROUP BY dominio, pais, termo, mencoes
