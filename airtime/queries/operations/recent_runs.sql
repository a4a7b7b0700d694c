SELECT row_number() OVER (ORDER BY run_at DESC, run_id DESC)::INT AS position,
       run_id, run_at, canal, descobertos, ingeridos, pulados, falhas
FROM ingestion_runs
QUALIFY position <= 500
