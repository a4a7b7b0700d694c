WITH picks AS (
  SELECT dominio, pais, week, video_id, title, count(*) AS mencoes, min(ordem) AS ordem,
         row_number() OVER (PARTITION BY dominio, pais, week ORDER BY count(*) DESC, video_id)::INT AS position
  FROM dated_mentions
  GROUP BY dominio, pais, week, video_id, title
), quotations AS (
  SELECT video_id, ordem, start,
         concat_ws(' ', lag(texto_limpo) OVER spoken, texto_limpo, lead(texto_limpo) OVER spoken) AS excerpt
  FROM silver_current
  WINDOW spoken AS (PARTITION BY video_id ORDER BY ordem)
)
SELECT dominio, pais, week, position, video_id, title, mencoes, start, excerpt
FROM picks JOIN quotations USING (video_id, ordem)
WHERE position <= 5
