WITH leaders AS (
  SELECT dominio, week, first(bloco ORDER BY n DESC, bloco) AS bloco, max(n) AS mencoes, max(n) / sum(n) AS share
  FROM (SELECT dominio, week, bloco, count(*) AS n FROM dated_mentions JOIN country_labels USING (pais) GROUP BY ALL)
  GROUP BY dominio, week
)
SELECT l.*, p.bloco AS previous_bloco, coalesce(p.bloco <> l.bloco, false) AS shifted
FROM leaders l LEFT JOIN leaders p ON p.dominio = l.dominio AND p.week = l.week - 7
