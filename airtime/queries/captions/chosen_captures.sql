SELECT *, timezone('UTC', fetched_at)::DATE AS dt,
       capture_id IN (SELECT capture_id FROM contract_violations) AS rejected
FROM usable_captures
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY lang = 'pt' DESC, fetched_at DESC, capture_id DESC) = 1
