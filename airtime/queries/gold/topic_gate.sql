SELECT video_id, dominio, channel_id, (count(*) FILTER (found))::INT AS terms_found, terms_found > 0 AS passes
FROM term_searches
GROUP BY video_id, dominio, channel_id
