-- Every readable time text in the tables, with its instant.
SELECT text, try_cast(text AS TIMESTAMPTZ) AS instant
FROM (SELECT unnest(entries).snippet.published_at AS text FROM feed_pages
      UNION SELECT snippet.published_at FROM video_resources)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
