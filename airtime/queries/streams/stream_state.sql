SELECT video_id, status, content_hash, error, ingested_at, attempts FROM state_merge
