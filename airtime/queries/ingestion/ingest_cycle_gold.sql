WITH passing AS (
  SELECT video_id
  FROM (SELECT video_id, channel_id, string_agg(texto_limpo, ' ' ORDER BY ordem) AS text
        FROM cycle_silver GROUP BY ALL)
  JOIN channel_terms USING (channel_id)
  WHERE contains(' ' || text || ' ', ' ' || termo || ' ')
)
SELECT dominio, pais, count(*) AS mencoes
FROM cycle_silver SEMI JOIN passing USING (video_id)
JOIN countries ON contains(' ' || texto_limpo || ' ', ' ' || pais || ' ')
GROUP BY ALL
