WITH words AS (
  SELECT DISTINCT * FROM (SELECT video_id, ordem, unnest(string_split(texto_limpo, ' ')) AS word FROM on_topic_segments)
  WHERE word NOT IN (SELECT unnest(string_split(pais, ' ')) FROM countries)
)
SELECT pais, row_number() OVER (PARTITION BY pais ORDER BY j / w DESC, j DESC, word)::INT AS position, word,
       j AS segments, j * (SELECT count(*) FROM on_topic_segments) / (c * w) AS lift
FROM (SELECT pais, word, count(*) AS j FROM segment_mentions JOIN words USING (video_id, ordem) GROUP BY ALL)
JOIN (SELECT word, count(*) AS w FROM words GROUP BY word) USING (word)
JOIN (SELECT pais, count(*) AS c FROM segment_mentions GROUP BY pais) USING (pais)
WHERE j >= 5
QUALIFY position <= 10
