SELECT dominio, pais,
       count(*) FILTER (termo = 'guerra') AS guerra,
       count(*) FILTER (termo = 'sancao') AS sancao,
       count(*) FILTER (termo = 'conflito') AS conflito,
       count(*) FILTER (termo = 'embargo') AS embargo,
       count(*) FILTER (termo = 'tropas') AS tropas,
       count(*) FILTER (termo = 'fronteira') AS fronteira,
       count(*) FILTER (termo = 'acordo') AS acordo,
       count(*) - guerra - sancao - conflito - embargo - tropas - fronteira - acordo AS other_terms
FROM segment_mentions JOIN segment_terms USING (video_id, ordem)
GROUP BY dominio, pais
