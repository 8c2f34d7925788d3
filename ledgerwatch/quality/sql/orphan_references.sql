SELECT link, missing_id, count(*) AS referring_rows
FROM (SELECT 'transaction-card' AS link, card_num AS missing_id
      FROM fact_transactions AS fact
      ANTI JOIN card_hist ON fact.card_num = rtrim(card_hist.card_num, ' ')
      UNION ALL
      SELECT 'transaction-terminal', terminal
      FROM fact_transactions ANTI JOIN terminal_hist ON terminal = terminal_id
      UNION ALL
      SELECT 'card-account', account_num FROM card_hist ANTI JOIN account_hist USING (account_num)
      UNION ALL
      SELECT 'account-client', client FROM account_hist ANTI JOIN client_hist ON client = client_id)
GROUP BY link, missing_id
