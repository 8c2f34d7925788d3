-- The cards that the model of alerts scores, and whether each did raise an alert.
WITH alerts AS (
    SELECT card_num, trans_date FROM ${rule_different_cities}
    UNION ALL
    SELECT card_num, trans_date FROM ${rule_selection_amount}
)
SELECT DISTINCT card_num,
       card_num IN (SELECT card_num FROM alerts
                    WHERE trans_date::DATE BETWEEN '2024-03-18' AND '2024-03-31') AS alerted
FROM fact_transactions
WHERE card_num IS NOT NULL AND trans_date < DATE '2024-03-18'
