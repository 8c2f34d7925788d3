WITH dated AS (
    SELECT *, trans_date::DATE AS day
    FROM fact_transactions
    WHERE trans_date IS NOT NULL AND amt IS NOT NULL AND oper_result = 'SUCCESS'
), daily AS (
    SELECT account_num, day AS trans_day, count(*) AS transactions,
           sum(if(oper_type = 'DEPOSIT', amt, 0))::DECIMAL(20, 2) AS paid_in,
           sum(if(oper_type IN ('PAYMENT', 'WITHDRAW', 'TRANSFER'), amt, 0))::DECIMAL(20, 2)
               AS paid_out,
           (sum(amt) - paid_in - paid_out)::DECIMAL(20, 2) AS other_amt
    FROM ${versions_in_force}
    GROUP BY account_num, day
)
SELECT *, (sum(paid_in - paid_out) OVER (PARTITION BY account_num ORDER BY trans_day))
              ::DECIMAL(20, 2) AS running_net
FROM daily
