SELECT video_id, title, published_at, timezone('UTC', published_at)::DATE AS day,
       date_trunc('week', timezone('UTC', published_at))::DATE AS week
FROM ingestion_state
WHERE published_at IS NOT NULL
