-- The rows of the three source tables in the columns that they share.
SELECT 'cards' AS feed, card_num AS entity_id, account AS link,
       coalesce(update_dt, create_dt) AS change_dt
FROM bank_cards
UNION ALL
SELECT 'accounts', account, client, coalesce(update_dt, create_dt) FROM bank_accounts
UNION ALL
SELECT 'clients', client_id, passport_num, coalesce(update_dt, create_dt) FROM bank_clients
