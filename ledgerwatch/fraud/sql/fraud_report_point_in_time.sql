SELECT trans_id, card_num, trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       DATE '2024-03-31' AS report_dt
FROM ${past_verdicts}
WHERE event_type IS NOT NULL
