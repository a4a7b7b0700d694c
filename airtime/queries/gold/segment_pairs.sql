-- Each pair of different countries that a segment names.
SELECT video_id, ordem, a.dominio, a.channel_id, a.pais AS pais_a, b.pais AS pais_b
FROM segment_mentions a JOIN segment_mentions b USING (video_id, ordem)
WHERE a.pais < b.pais
