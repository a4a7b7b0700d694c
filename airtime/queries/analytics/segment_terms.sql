-- The action terms that lie wholly within each on-topic segment.
SELECT video_id, ordem, termo
FROM on_topic_segments JOIN channel_terms USING (channel_id)
WHERE contains(' ' || texto_limpo || ' ', ' ' || termo || ' ')
