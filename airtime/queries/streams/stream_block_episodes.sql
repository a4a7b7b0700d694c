WITH refused AS (
  SELECT *, fetched_at > lag(fetched_at) OVER (ORDER BY fetched_at, capture_id) + INTERVAL 60 MINUTE AS opens
  FROM (SELECT DISTINCT capture_id, video_id, channel_id, fetched_at FROM transcripts WHERE error = 'blocked')
)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY fetched_at, capture_id) AS episode FROM refused)
GROUP BY episode
