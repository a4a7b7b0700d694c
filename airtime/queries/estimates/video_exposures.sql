-- All the values of which approx_exposure_quantiles estimates quantiles, in rising order.
SELECT dominio, pais, list(seconds ORDER BY seconds) AS exposures
FROM (SELECT dominio, pais, video_id, sum(duration) AS seconds FROM segment_mentions GROUP BY ALL)
GROUP BY ALL
