-- The action terms of every channel that is configured or has Silver rows.
SELECT DISTINCT channel_id, termo
FROM (SELECT channel_id,
             unnest(if(len(vocabulario) > 0, vocabulario,
                       ['guerra', 'sancao', 'conflito', 'embargo', 'tropas', 'fronteira', 'acordo'])) AS termo
      FROM (SELECT DISTINCT channel_id FROM silver_segments) FULL JOIN channels USING (channel_id))
WHERE termo <> ''
