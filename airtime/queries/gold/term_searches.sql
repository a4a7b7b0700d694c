-- Each video with each of its terms, and whether its whole text holds the term.
SELECT video_id, dominio, channel_id, termo, contains(' ' || text || ' ', ' ' || termo || ' ') AS found
FROM (SELECT video_id, dominio, channel_id, string_agg(texto_limpo, ' ' ORDER BY ordem) AS text
      FROM silver_current GROUP BY ALL)
LEFT JOIN channel_terms USING (channel_id)
