SELECT trans_id, card_num, trans_date, amt, client_id, passport_num, entry_dt
FROM ${transactions_on_their_day}
JOIN (SELECT DISTINCT passport_num, entry_dt FROM blacklist_sheets) USING (passport_num)
WHERE day >= entry_dt
