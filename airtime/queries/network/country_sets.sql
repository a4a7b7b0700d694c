WITH named AS (
  SELECT DISTINCT video_id, pais FROM segment_mentions
), threes AS (
  SELECT video_id, concat_ws('|', a.pais, b.pais, c.pais) AS members, c.pais AS last
  FROM named a JOIN named b USING (video_id) JOIN named c USING (video_id)
  WHERE a.pais < b.pais AND b.pais < c.pais
), fours AS (
  SELECT members || '|' || pais AS members FROM threes JOIN named USING (video_id) WHERE last < pais
)
SELECT members, size, count(*) AS videos, videos / (SELECT count(DISTINCT video_id) FROM named) AS support
FROM (SELECT members, 3 AS size FROM threes UNION ALL SELECT members, 4 FROM fours)
GROUP BY members, size
HAVING videos >= 3 AND 200 * videos >= (SELECT count(DISTINCT video_id) FROM named)
