-- The rows of the four histories in the columns that they share.
SELECT 'cards' AS dimension, card_num AS entity_id, effective_from, effective_to, deleted_flg
FROM card_hist
UNION ALL
SELECT 'accounts', account_num, effective_from, effective_to, deleted_flg FROM account_hist
UNION ALL
SELECT 'clients', client_id, effective_from, effective_to, deleted_flg FROM client_hist
UNION ALL
SELECT 'terminals', terminal_id, effective_from, effective_to, deleted_flg FROM terminal_hist
