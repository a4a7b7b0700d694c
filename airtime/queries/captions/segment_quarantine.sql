SELECT c.video_id, ordem, capture_id, text, start, duration, 'empty_text' AS motivo
FROM chosen_captures c JOIN raw_segments USING (capture_id)
WHERE NOT rejected AND texto_limpo = ''
