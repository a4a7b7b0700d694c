-- Silver's current rows after the cycle.
WITH ingested AS (SELECT * FROM cycle_decisions WHERE outcome = 'ingested')
SELECT b.* REPLACE (i.channel_id AS channel_id, i.dominio AS dominio)
FROM silver_build b JOIN ingested i USING (video_id)
UNION ALL
SELECT * FROM silver_current ANTI JOIN ingested USING (video_id)
