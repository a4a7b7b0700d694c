SELECT *, floor(start * 1000 + 0.5)::BIGINT AS from_ms, from_ms + floor(duration * 1000 + 0.5)::BIGINT AS to_ms
FROM segment_mentions
