-- The true values of what approx_country_reach estimates.
SELECT pais, week, count(*) AS mencoes, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
       (SELECT count(DISTINCT channel_id) FROM dated_mentions e WHERE e.pais = m.pais AND e.week <= m.week)
         AS channels_to_date
FROM dated_mentions m
GROUP BY pais, week
