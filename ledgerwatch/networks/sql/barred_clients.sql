SELECT DISTINCT client_id
FROM client_hist SEMI JOIN fact_blacklist USING (passport_num)
WHERE client_id IS NOT NULL
