WITH stored AS (
  SELECT video_id, channel_id, dominio, dt, count(*)::INT AS transcript_len,
         string_agg(ordem || ':' || texto_limpo ORDER BY ordem) AS content
  FROM silver_current GROUP BY ALL
),
matches AS (
  SELECT video_id, first(content_hash ORDER BY lang = 'pt' DESC, fetched_at DESC, capture_id DESC) AS content_hash
  FROM usable_captures ANTI JOIN contract_violations USING (capture_id)
  JOIN (SELECT capture_id, string_agg(ordem || ':' || texto_limpo ORDER BY ordem) AS content
        FROM segment_cleaning WHERE texto_limpo <> '' GROUP BY capture_id) USING (capture_id)
  JOIN stored USING (video_id, content)
  GROUP BY video_id
)
SELECT video_id, s.channel_id, dominio, 'INGESTED' AS status, transcript_len,
       timezone('UTC', dt::TIMESTAMP) AS ingested_at, attempts, published_at, title, content_hash,
       max(published_at) OVER (PARTITION BY s.channel_id) AS last_published_at,
       (sum(attempts) OVER (PARTITION BY s.channel_id))::BIGINT AS videos_total
FROM stored s
JOIN (SELECT video_id, count(DISTINCT (dominio, dt))::INT AS attempts FROM silver_segments GROUP BY 1) USING (video_id)
LEFT JOIN matches USING (video_id)
LEFT JOIN video_metadata USING (video_id)
