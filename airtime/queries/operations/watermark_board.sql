SELECT *, row_number() OVER (ORDER BY last_run_at DESC NULLS LAST, channel_id) AS position FROM channel_watermark
