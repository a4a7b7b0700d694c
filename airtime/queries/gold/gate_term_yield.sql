SELECT dominio, termo, count(*) AS videos, count(*) FILTER (found) AS found_in,
       count(*) FILTER (found AND terms_found = 1) AS only_term_in
FROM term_searches JOIN topic_gate USING (video_id, dominio)
WHERE termo IS NOT NULL
GROUP BY ALL
