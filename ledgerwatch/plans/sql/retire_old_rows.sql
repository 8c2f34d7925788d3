WITH stored (table_name, last_day, id, amt) AS (
    SELECT 'fact_transactions', trans_date::DATE, trans_id, coalesce(amt, 0) FROM fact_transactions
    UNION ALL SELECT 'card_hist', effective_to, card_num, NULL FROM card_hist
    UNION ALL SELECT 'account_hist', effective_to, account_num, NULL FROM account_hist
    UNION ALL SELECT 'client_hist', effective_to, client_id, NULL FROM client_hist
    UNION ALL SELECT 'terminal_hist', effective_to, terminal_id, NULL FROM terminal_hist
)
SELECT table_name, last_day, if(last_day < DATE '2024-03-01', 'cold', 'warehouse') AS tier,
       count(*) AS stored_rows, count(DISTINCT id) AS distinct_ids,
       sum(amt)::DECIMAL(20, 2) AS amount
FROM stored
GROUP BY table_name, last_day
