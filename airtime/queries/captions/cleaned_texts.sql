-- Every raw text in the tables, with its cleaned form.
SELECT text, coalesce(array_to_string(list_filter(
         regexp_extract_all(strip_accents(lower(text)), '[a-z]+'),
         lambda word: length(word) > 2 AND word NOT IN (
           'entao', 'olha', 'tipo', 'veja', 'bem', 'que', 'aqui', 'isso', 'pratica', 'com', 'para')
       ), ' '), '') AS cleaned
FROM (SELECT unnest(segments).text AS text FROM transcripts
      UNION SELECT title FROM ingestion_state
      UNION SELECT phrase FROM watch_phrases
      UNION SELECT pais FROM countries)
