WITH active_days AS (
  SELECT *, day - row_number() OVER (PARTITION BY channel_id ORDER BY day)::INT AS streak
  FROM (SELECT DISTINCT channel_id, timezone('UTC', run_at)::DATE AS day FROM ingestion_runs)
  WHERE channel_id IS NOT NULL
)
SELECT channel_id, count(*) OVER (PARTITION BY channel_id) AS streaks, min(day) AS first_day, max(day) AS last_day,
       count(*) AS days, count(*) >= 7 AS meets_goal
FROM active_days
GROUP BY channel_id, streak
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, min(day) DESC) = 1
