SELECT client_id, held.passport_num AS client_passport, listed.passport_num AS listed_passport,
       min(entry_dt) AS entry_dt
FROM (FROM client_hist ANTI JOIN fact_blacklist USING (passport_num)) AS held
JOIN fact_blacklist AS listed
  ON regexp_replace(held.passport_num, '[^0-9]', '', 'g')
     = regexp_replace(listed.passport_num, '[^0-9]', '', 'g')
WHERE client_id IS NOT NULL AND regexp_matches(held.passport_num, '[0-9]')
GROUP BY client_id, client_passport, listed_passport
