-- The analysts' headline figures, without the time of publication.
SELECT dominio, written AS has_gold, mencoes, focus_bloc, top_country, label_a AS top_pair_a, label_b AS top_pair_b
FROM gold_refresh
LEFT JOIN (SELECT dominio, first(bloco ORDER BY mencoes DESC, bloco) AS focus_bloc
           FROM bloc_mentions GROUP BY dominio) USING (dominio)
LEFT JOIN (SELECT dominio, first(pais_pt ORDER BY mencoes DESC, pais_pt) AS top_country
           FROM country_ranking GROUP BY dominio) USING (dominio)
LEFT JOIN (SELECT * FROM top_pairs WHERE position = 1) USING (dominio)
