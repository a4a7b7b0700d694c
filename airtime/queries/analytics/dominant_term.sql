SELECT dominio, pais, termo, segments, segments - lead(segments, 1, 0) OVER by_count AS margin
FROM country_term_matrix
WINDOW by_count AS (PARTITION BY dominio, pais ORDER BY segments DESC, termo)
QUALIFY row_number() OVER by_count = 1
