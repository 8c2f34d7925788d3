WITH marked AS (
    SELECT *, trans_date >= lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
                            + INTERVAL 20 MINUTE AS opens
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS number
    FROM marked
)
SELECT card_num, min(trans_date) AS first_date, max(trans_date) AS last_date,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects
FROM numbered
GROUP BY card_num, number
HAVING rejects >= 2
