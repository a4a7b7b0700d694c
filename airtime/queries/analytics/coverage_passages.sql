WITH reached AS (
  SELECT *, max(to_ms) OVER (PARTITION BY video_id, pais ORDER BY from_ms, ordem
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM timed_mentions
), numbered AS (
  SELECT *, count(*) FILTER (reach IS NULL OR from_ms > reach + 30000)
              OVER (PARTITION BY video_id, pais ORDER BY from_ms, ordem) AS passage
  FROM reached
)
SELECT video_id, pais, min(from_ms) AS start_ms, max(to_ms) AS end_ms, count(*) AS mencoes,
       sum(greatest(to_ms - greatest(from_ms, reach), 0))::BIGINT AS spoken_ms
FROM numbered
GROUP BY video_id, pais, passage
