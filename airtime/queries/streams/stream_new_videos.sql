SELECT channel_id, video_id, min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at,
       count(DISTINCT polled_at) AS polls, min(published_at) AS published_at
FROM feed_entries
WHERE video_id IS NOT NULL
GROUP BY ALL
