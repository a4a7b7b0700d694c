-- Every segment of every distinct capture.
SELECT capture_id, video_id, ordem, segment.text AS text, segment.start AS start, segment.duration AS duration,
       coalesce(cleaned, '') AS texto_limpo
FROM (SELECT capture_id, video_id, unnest(segments) AS segment, unnest(range(len(segments))) AS ordem
      FROM (SELECT DISTINCT ON (capture_id) * FROM transcripts))
LEFT JOIN cleaned_texts c ON c.text = segment.text
