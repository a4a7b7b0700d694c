SELECT pais, cleaned, cleaned <> '' AND cleaned = pais AS matchable,
       (SELECT count(*) FROM on_topic_segments WHERE contains(' ' || texto_limpo || ' ', ' ' || pais || ' '))
         AS mencoes,
       (SELECT count(*) FROM on_topic_segments WHERE contains(' ' || texto_limpo || ' ', ' ' || cleaned || ' '))
         AS mencoes_cleaned
FROM countries JOIN cleaned_texts ON text = pais
