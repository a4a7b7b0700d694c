SELECT DISTINCT capture_id, video_id, channel_id, lang, fetched_at, len(segments)::INT AS n_segments,
       CASE WHEN len(list_filter(segments, lambda s: s.text IS NULL)) = 0
            THEN left(sha256(array_to_string(list_transform(segments, lambda s: s.text), ' ')), 16)
       END AS content_hash
FROM transcripts
WHERE lang IN ('pt', 'pt-BR') AND len(segments) > 0
