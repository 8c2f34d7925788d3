SELECT trans_date::DATE AS trans_day,
       count(*) AS transactions,
       count(file_name) AS added,
       count(DISTINCT card_num) AS cards,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount
FROM (FROM fact_transactions UNION ALL BY NAME FROM ${valid_lines})
GROUP BY trans_day
