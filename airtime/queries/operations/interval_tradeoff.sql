WITH published AS (SELECT channel_id, published_at FROM video_metadata WHERE published_at IS NOT NULL),
choices AS (SELECT unnest([30, 60, 720]) AS interval_min),
waits AS (
  SELECT *, time_bucket(to_minutes(interval_min), published_at) + to_minutes(interval_min) AS cycle_at,
         row_number() OVER (PARTITION BY channel_id, interval_min, cycle_at ORDER BY published_at DESC)
           <= least(coalesce(max_videos_por_ciclo, 5), 10) AND published_at IS NOT NULL AS is_taken
  FROM channels LEFT JOIN published USING (channel_id), choices
  WHERE ativo IS NOT FALSE
)
SELECT channel_id, interval_min, count(published_at) AS videos, count(*) FILTER (is_taken) AS taken,
       videos - taken AS lost, count(DISTINCT cycle_at) FILTER (is_taken) AS busy_cycles,
       avg(epoch_us(cycle_at) - epoch_us(published_at)) FILTER (is_taken) / 1e6 AS mean_wait_seconds,
       busy_cycles + 1440 // interval_min
         * (SELECT coalesce(max(published_at)::DATE - min(published_at)::DATE + 1, 0) FROM published) AS units
FROM waits
GROUP BY channel_id, interval_min
