SELECT video_id, ordem, pais, dominio, channel_id, start, duration
FROM on_topic_segments JOIN countries ON contains(' ' || texto_limpo || ' ', ' ' || pais || ' ')
