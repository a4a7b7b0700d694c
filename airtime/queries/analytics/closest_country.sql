SELECT dominio, pais, first(partner ORDER BY mencoes_juntos DESC, partner) AS partner,
       max(mencoes_juntos) AS mencoes_juntos, count(*) AS partners
FROM country_links
GROUP BY dominio, pais
