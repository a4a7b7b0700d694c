WITH RECURSIVE dated AS (
  SELECT DISTINCT video_id, channel_id, pais_a, pais_b, published_at
  FROM segment_pairs JOIN publication_dates USING (video_id)
), links AS (
  SELECT DISTINCT a.video_id AS here, b.video_id AS there
  FROM dated a JOIN dated b USING (channel_id, pais_a, pais_b)
  WHERE abs(epoch_us(a.published_at) - epoch_us(b.published_at)) <= 72 * 3600 * 1000000::BIGINT
), reached AS (
  SELECT here AS video_id, there FROM links
  UNION
  SELECT r.video_id, l.there FROM reached r JOIN links l ON l.here = r.there
)
SELECT video_id, channel_id, thread_id, count(*) OVER thread AS thread_videos,
       min(published_at) OVER thread AS thread_start, max(published_at) OVER thread AS thread_end
FROM (SELECT DISTINCT video_id, channel_id, published_at FROM dated)
JOIN (SELECT video_id, min(there) AS thread_id FROM reached GROUP BY video_id) USING (video_id)
WINDOW thread AS (PARTITION BY thread_id)
