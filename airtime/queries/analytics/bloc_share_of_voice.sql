SELECT dominio, bloco, count(*) AS segments, sum(duration) / 60 AS minutes,
       sum(duration) / sum(sum(duration)) OVER (PARTITION BY dominio) AS share
FROM (SELECT DISTINCT dominio, bloco, video_id, ordem, duration FROM segment_mentions JOIN country_labels USING (pais))
GROUP BY dominio, bloco
