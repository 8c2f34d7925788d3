SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount
FROM fact_transactions
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal, hour_start
