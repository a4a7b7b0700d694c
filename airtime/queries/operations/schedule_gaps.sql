WITH pauses AS (
  SELECT channel_id, lag(run_at) OVER (PARTITION BY channel_id ORDER BY run_at) AS gap_start, run_at AS gap_end,
         if(intervalo_min >= 1, intervalo_min, 60) * 6e7 AS planned, epoch_us(gap_end) - epoch_us(gap_start) AS pause
  FROM (SELECT DISTINCT channel_id, run_at FROM ingestion_runs) JOIN channels USING (channel_id)
)
SELECT channel_id, gap_start, gap_end, pause // 60000000 AS gap_min,
       floor(pause / planned + 0.5)::BIGINT - 1 AS missed_cycles
FROM pauses
WHERE pause > 1.5 * planned
