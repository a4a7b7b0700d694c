WITH titles AS (
  SELECT video_id, g.dominio, pais, true AS in_title
  FROM topic_gate g JOIN ingestion_state USING (video_id) JOIN cleaned_texts ON text = title
  JOIN countries ON pais <> '' AND contains(' ' || cleaned || ' ', ' ' || pais || ' ')
  WHERE passes
)
SELECT dominio, pais, count(*) FILTER (in_title AND in_captions) AS in_both,
       count(*) FILTER (in_captions IS NULL) AS title_only, count(*) FILTER (in_title IS NULL) AS captions_only
FROM titles
FULL JOIN (SELECT DISTINCT video_id, dominio, pais, true AS in_captions FROM segment_mentions)
  USING (video_id, dominio, pais)
GROUP BY ALL
