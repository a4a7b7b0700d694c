WITH weekly AS (
  SELECT dominio, week, pais_a, pais_b, count(*) AS n
  FROM segment_pairs JOIN publication_dates USING (video_id) GROUP BY ALL
)
SELECT dominio, w.week, pais_a, pais_b, w.n AS mencoes_juntos,
       coalesce(sum(o.n) FILTER (o.week BETWEEN w.week - 28 AND w.week - 7), 0)::BIGINT AS previous_4w,
       min(o.week) = w.week AS is_new
FROM weekly w JOIN weekly o USING (dominio, pais_a, pais_b)
WHERE w.n >= 3 AND w.week >= (SELECT min(m.week) + 28 FROM dated_mentions m WHERE m.dominio = w.dominio)
GROUP BY dominio, w.week, pais_a, pais_b, w.n
HAVING w.n > previous_4w
