SELECT c.video_id, ordem, texto_limpo, start, duration, len(string_split(texto_limpo, ' '))::INT AS n_palavras,
       channel_id, coalesce(dominio, 'unknown') AS dominio, dt
FROM chosen_captures c
JOIN raw_segments USING (capture_id)
LEFT JOIN channels USING (channel_id)
WHERE NOT rejected AND texto_limpo <> ''
