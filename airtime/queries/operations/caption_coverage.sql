WITH parsed AS (
  SELECT video_id, regexp_extract(duration_iso,
           '^(P)(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?$', ['p', 'd', 'h', 'm', 's']) AS part
  FROM video_metadata
  WHERE regexp_matches(duration_iso, '\d')
), lengths AS (
  SELECT video_id, ('0' || part.d)::BIGINT * 86400 + ('0' || part.h)::BIGINT * 3600
                   + ('0' || part.m)::BIGINT * 60 + ('0' || part.s)::BIGINT AS video_seconds
  FROM parsed
  WHERE part.p = 'P'
)
SELECT video_id, max(start + duration) AS caption_end, video_seconds, caption_end / nullif(video_seconds, 0) AS coverage
FROM silver_current LEFT JOIN lengths USING (video_id)
GROUP BY video_id, video_seconds
