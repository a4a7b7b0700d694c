WITH recent AS (
  SELECT count(*) AS cycles, coalesce(sum(COLUMNS('descobertos|ingeridos|pulados|falhas')), 0)::BIGINT,
         max(run_at) AS last_run_at,
         floor((epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00Z') - epoch_us(max(run_at))) / 6e7)::BIGINT AS age_min
  FROM recent_runs
)
SELECT *,
       CASE WHEN age_min < 60 THEN age_min || ' min'
            WHEN age_min < 1440 THEN (age_min // 60) || ' h'
            ELSE (age_min // 1440) || ' dia(s)' END AS age_label,
       CASE WHEN age_min <= 60 THEN 'active' WHEN age_min <= 1440 THEN 'check' WHEN age_min > 1440 THEN 'stopped'
       END AS health,
       (SELECT count(*) FROM ingestion_state) AS videos,
       (SELECT count(*) FROM ingestion_state WHERE status = 'FAILED') AS failed_videos,
       (SELECT count(*) FROM channel_watermark) AS watermarks
FROM recent
