SELECT timezone('UTC', date_trunc('hour', timezone('UTC', run_at))) AS hour_start,
       coalesce(dominio, 'unknown') AS dominio, count(*) AS cycles,
       count(*) FILTER (coalesce(descobertos, 0) = 0) AS idle_cycles,
       coalesce(sum(COLUMNS('descobertos|ingeridos|pulados|falhas')), 0)::BIGINT
FROM ingestion_runs
GROUP BY 1, 2
