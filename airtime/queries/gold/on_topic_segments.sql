SELECT * FROM silver_current WHERE video_id IN (SELECT video_id FROM topic_gate WHERE passes)
