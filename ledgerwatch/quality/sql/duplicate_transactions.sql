SELECT trans_id, count(*) AS copies,
       count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS variants,
       min(trans_date) AS first_date, max(trans_date) AS last_date,
       coalesce(sum(amt) - max(amt), 0)::DECIMAL(20, 2) AS excess_amt
FROM fact_transactions
WHERE trans_id IS NOT NULL
GROUP BY trans_id
HAVING count(*) > 1
