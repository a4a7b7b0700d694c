SELECT status, count(*) AS videos FROM ingestion_state GROUP BY status
