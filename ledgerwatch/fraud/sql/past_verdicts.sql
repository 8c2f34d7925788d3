-- The four rules on the loaded transactions, as things stood on each one's day.
WITH dated AS (
    SELECT *, trans_date::DATE AS day, trans_date::DATE AS listed_by FROM fact_transactions
)
FROM ${rule_verdicts}
