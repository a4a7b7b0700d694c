SELECT *, channel_share / domain_share AS lift
FROM (SELECT dominio, channel_id, pais, count(*) AS mencoes,
             count(*) / sum(count(*)) OVER (PARTITION BY dominio, channel_id) AS channel_share,
             sum(count(*)) OVER (PARTITION BY dominio, pais) / sum(count(*)) OVER (PARTITION BY dominio) AS domain_share
      FROM segment_mentions
      GROUP BY dominio, channel_id, pais)
