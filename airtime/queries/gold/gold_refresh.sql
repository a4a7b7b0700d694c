SELECT dominio,
       (SELECT count(*) FROM topic_gate g WHERE g.dominio = d.dominio) AS videos,
       (SELECT count(*) FROM topic_gate g WHERE g.dominio = d.dominio AND passes) AS passing_videos,
       (SELECT count(*) FROM gold_mentions g WHERE g.dominio = d.dominio) AS mention_rows,
       (SELECT count(*) FROM gold_cooccurrence g WHERE g.dominio = d.dominio) AS pair_rows,
       (SELECT count(*) FROM segment_mentions g WHERE g.dominio = d.dominio) AS mencoes,
       (SELECT count(*) FROM segment_pairs g WHERE g.dominio = d.dominio) AS mencoes_juntos,
       dominio IN (SELECT dominio FROM silver_current) AS written
FROM (SELECT dominio FROM channels UNION SELECT dominio FROM silver_current) d
