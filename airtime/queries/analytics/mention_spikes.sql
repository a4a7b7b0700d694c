WITH daily AS (
  SELECT dominio, pais, day, count(*) AS mencoes, count(DISTINCT channel_id) AS channels
  FROM dated_mentions GROUP BY ALL
), compared AS (
  SELECT *, (SELECT coalesce(sum(o.mencoes), 0)::BIGINT FROM daily o
             WHERE o.dominio = d.dominio AND o.pais = d.pais AND o.day BETWEEN d.day - 7 AND d.day - 1) AS previous_7d
  FROM daily d
  WHERE day >= (SELECT min(o.day) + 7 FROM daily o WHERE o.dominio = d.dominio)
)
SELECT dominio, pais, day, mencoes, previous_7d, 7 * mencoes / nullif(previous_7d, 0) AS ratio, channels
FROM compared
WHERE mencoes >= 10 AND 7 * mencoes >= 3 * previous_7d
