-- The true count of every two-word phrase of the on-topic segments.
SELECT phrase, count(*) AS occurrences, phrase IN (SELECT pais FROM countries) AS monitored
FROM (SELECT unnest(words[:-2]) || ' ' || unnest(words[2:]) AS phrase
      FROM (SELECT string_split(texto_limpo, ' ') AS words FROM on_topic_segments))
GROUP BY phrase
