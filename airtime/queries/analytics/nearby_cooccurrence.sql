SELECT a.dominio, a.pais, b.pais AS partner, count(DISTINCT (video_id, a.ordem)) AS mencoes,
       count(DISTINCT video_id) AS videos
FROM timed_mentions a JOIN timed_mentions b USING (video_id)
WHERE a.pais <> b.pais AND abs(a.from_ms - b.from_ms) <= 30000
GROUP BY ALL
