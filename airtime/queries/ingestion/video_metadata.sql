SELECT video_id, channel_id,
       coalesce(snippet.title, '') AS title,
       left(coalesce(snippet.description, ''), 500) AS description,
       instant AS published_at,
       coalesce(content_details.duration, '') AS duration_iso,
       if(regexp_full_match(r.statistics.view_count, '\d{1,18}'), r.statistics.view_count, '0')::BIGINT AS view_count,
       if(regexp_full_match(r.statistics.like_count, '\d{1,18}'), r.statistics.like_count, '0')::BIGINT AS like_count,
       if(regexp_full_match(r.statistics.comment_count, '\d{1,18}'), r.statistics.comment_count, '0')::BIGINT
         AS comment_count,
       coalesce(array_to_string(snippet.tags, ','), '') AS tags,
       coalesce(snippet.category_id, '') AS category_id,
       coalesce(snippet.default_audio_language, '') AS default_audio_language,
       coalesce(snippet.live_broadcast_content, 'none') AS live_broadcast_content
FROM video_resources r LEFT JOIN readable_instants ON text = snippet.published_at
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
