-- Walks back from each success for as long as the run holds.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
                  PARTITION BY card_num
                  ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal) AS place
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
),
runs AS (
    SELECT trans_id, card_num, trans_date, amt, place,
           0::BIGINT AS rejects, trans_date AS first_date, amt AS first_amt
    FROM numbered
    WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT runs.trans_id, runs.card_num, runs.trans_date, runs.amt, runs.place,
           rejects + 1, earlier.trans_date, earlier.amt
    FROM runs
    JOIN numbered AS earlier
      ON earlier.card_num = runs.card_num AND earlier.place = runs.place - rejects - 1
    WHERE earlier.oper_result = 'REJECT' AND earlier.amt > first_amt
      AND earlier.trans_date > runs.trans_date - INTERVAL 20 MINUTE
)
SELECT * EXCLUDE (place)
FROM runs
WHERE rejects >= 2
QUALIFY rejects = max(rejects) OVER (PARTITION BY card_num, place)
