SELECT 'cards' AS feed, * FROM (
    WITH old AS (SELECT card_num AS entity_id, account_num AS link, * FROM card_hist),
         new AS (SELECT card_num AS entity_id, account AS link, * FROM bank_cards)
    FROM ${merge_actions})
UNION ALL
SELECT 'accounts', * FROM (
    WITH old AS (SELECT account_num AS entity_id, client AS link, * FROM account_hist),
         new AS (SELECT account AS entity_id, client AS link, * FROM bank_accounts)
    FROM ${merge_actions})
UNION ALL
SELECT 'clients', * FROM (
    WITH old AS (SELECT client_id AS entity_id, passport_num AS link, * FROM client_hist),
         new AS (SELECT client_id AS entity_id, passport_num AS link, * FROM bank_clients)
    FROM ${merge_actions})
