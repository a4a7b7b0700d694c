SELECT day, page_units, coalesce(metadata_units, 0) AS metadata_units,
       (page_units + coalesce(metadata_units, 0)) / 10000 AS quota_share
FROM (SELECT timezone('UTC', polled_at)::DATE AS day, count(DISTINCT (channel_id, polled_at, page_no)) AS page_units
      FROM feed_pages GROUP BY day)
FULL JOIN (SELECT timezone('UTC', requested_at)::DATE AS day,
                  sum(greatest(1, (len(list_distinct(list_transform(videos, lambda v: v.video_id))) + 49) // 50))
                    ::BIGINT AS metadata_units
           FROM (SELECT DISTINCT * FROM metadata_requests) GROUP BY day) USING (day)
