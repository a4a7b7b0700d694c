SELECT channel_id, polled_at,
       (row_number() OVER (PARTITION BY channel_id, polled_at ORDER BY page_no, place) - 1)::INT AS position,
       page_no, entry.content_details.video_id AS video_id, instant AS published_at
FROM (SELECT channel_id, polled_at, page_no, unnest(entries) AS entry, unnest(range(len(entries))) AS place
      FROM (SELECT DISTINCT * FROM feed_pages))
LEFT JOIN readable_instants ON text = entry.snippet.published_at
