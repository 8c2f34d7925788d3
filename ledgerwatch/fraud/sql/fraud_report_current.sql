WITH dated AS (
    SELECT *, DATE '2024-03-31' AS day, 'infinity'::DATE AS listed_by FROM fact_transactions
)
SELECT trans_id, card_num, trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       day AS report_dt
FROM ${rule_verdicts}
WHERE event_type IS NOT NULL
