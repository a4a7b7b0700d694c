WITH passing AS (
  SELECT video_id, dominio, dt
  FROM (SELECT video_id, dominio, dt, channel_id, string_agg(texto_limpo, ' ' ORDER BY ordem) AS text
        FROM silver_segments GROUP BY ALL)
  JOIN channel_terms USING (channel_id)
  WHERE contains(' ' || text || ' ', ' ' || termo || ' ')
), counts AS (
  SELECT video_id, dominio, dt, pais, count(*) AS n
  FROM silver_segments SEMI JOIN passing USING (video_id, dominio, dt)
  JOIN countries ON contains(' ' || texto_limpo || ' ', ' ' || pais || ' ')
  GROUP BY ALL
), calendar AS (
  SELECT DISTINCT dt AS as_of FROM silver_segments
), current_then AS (
  SELECT * FROM calendar JOIN (SELECT DISTINCT video_id, dominio, dt FROM silver_segments) ON dt <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, video_id ORDER BY dt DESC, dominio DESC) = 1
), totals AS (
  SELECT as_of, dominio, pais, coalesce(sum(n), 0)::BIGINT AS mencoes
  FROM (SELECT DISTINCT as_of, dominio, pais FROM calendar JOIN counts ON dt <= as_of)
  LEFT JOIN (SELECT * FROM current_then JOIN counts USING (video_id, dominio, dt)) USING (as_of, dominio, pais)
  GROUP BY ALL
)
SELECT as_of AS dt, dominio, pais,
       mencoes - lag(mencoes, 1, 0) OVER (PARTITION BY dominio, pais ORDER BY as_of) AS delta, mencoes
FROM totals
QUALIFY delta <> 0
