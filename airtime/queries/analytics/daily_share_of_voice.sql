WITH daily AS (
  SELECT dominio, day, pais, count(*) AS mencoes, sum(duration) / 60 AS minutes FROM dated_mentions GROUP BY ALL
)
SELECT d.dominio, d.day, d.pais, d.mencoes, d.minutes,
       d.minutes / sum(o.minutes) FILTER (o.day = d.day) AS share,
       sum(o.minutes) FILTER (o.pais = d.pais) AS minutes_7d,
       minutes_7d / sum(o.minutes) AS share_7d
FROM daily d JOIN daily o ON o.dominio = d.dominio AND o.day BETWEEN d.day - 6 AND d.day
GROUP BY d.dominio, d.day, d.pais, d.mencoes, d.minutes
