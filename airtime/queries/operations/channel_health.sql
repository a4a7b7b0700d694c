SELECT channel_id, count(run_id) AS cycles, coalesce(sum(COLUMNS('descobertos|ingeridos|pulados|falhas')), 0)::BIGINT,
       max(run_at) AS last_run_at,
       floor((epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00Z') - epoch_us(max(run_at))) / 6e7)::BIGINT AS age_min,
       CASE WHEN cycles = 0 THEN 'never' WHEN age_min <= 60 THEN 'active' WHEN age_min <= 1440 THEN 'check'
            ELSE 'stopped' END AS health,
       cycles = 0 OR age_min >= coalesce(intervalo_min, 60) AS due
FROM channels LEFT JOIN ingestion_runs USING (channel_id)
WHERE ativo IS NOT FALSE
GROUP BY channel_id, intervalo_min
