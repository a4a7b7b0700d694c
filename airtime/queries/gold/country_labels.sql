SELECT pais, pais_ingles, coalesce(pais_pt, upper(pais[1]) || lower(pais[2:])) AS pais_pt,
       coalesce(bloco, 'Outros / Global') AS bloco
FROM countries
