SELECT capture_id, ordem, texto_limpo, len(regexp_extract_all(texto_limpo, '[a-z]+'))::INT AS n_palavras
FROM raw_segments
