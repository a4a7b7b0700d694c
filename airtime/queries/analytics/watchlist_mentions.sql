SELECT phrase_id, cleaned, count(video_id) AS mencoes, count(DISTINCT video_id) AS videos,
       coalesce(sum(duration), 0) / 60 AS minutes
FROM watch_phrases JOIN cleaned_texts ON text = phrase AND cleaned <> ''
LEFT JOIN on_topic_segments ON contains(' ' || texto_limpo || ' ', ' ' || cleaned || ' ')
GROUP BY ALL
