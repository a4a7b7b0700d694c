SELECT row_number() OVER (ORDER BY discovered_at DESC, video_id)::INT AS position,
       video_id, channel_id, dominio, error, attempts, discovered_at
FROM ingestion_state
WHERE status = 'FAILED'
QUALIFY position <= 200
