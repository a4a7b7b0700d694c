SELECT dominio, nation, count(*) AS segments, sum(duration) / 60 AS minutes,
       sum(duration) / sum(sum(duration)) OVER (PARTITION BY dominio) AS "share"
FROM (SELECT DISTINCT dominio, coalesce(pais_ingles, pais) AS nation, video_id, ordem, duration
      FROM segment_mentions JOIN countries USING (pais))
GROUP BY dominio, nation
