-- The latest date that the warehouse holds from each feed.
SELECT feed, coalesce(latest, DATE '1900-01-01') AS mark
FROM (SELECT 'cards' AS feed, max(effective_from) AS latest FROM card_hist WHERE deleted_flg = 0
      UNION ALL SELECT 'accounts', max(effective_from) FROM account_hist WHERE deleted_flg = 0
      UNION ALL SELECT 'clients', max(effective_from) FROM client_hist WHERE deleted_flg = 0
      UNION ALL SELECT 'blacklist', max(entry_dt) FROM fact_blacklist
      UNION ALL SELECT 'transactions', max(trans_date)::DATE FROM fact_transactions)
