WITH card AS (FROM card_hist WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0),
account AS (FROM account_hist WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0),
holder AS (FROM client_hist WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0)
SELECT rtrim(card_num, ' ') AS card_num, card.account_num, valid_to, client_id,
       if(client_id IS NULL, NULL, concat(last_name, ' ', first_name, ' ', patronymic)) AS fio,
       passport_num, phone,
       EXISTS (FROM fact_blacklist WHERE passport_num = holder.passport_num) AS blacklisted
FROM card
LEFT JOIN account ON account.account_num = card.account_num
LEFT JOIN holder ON holder.client_id = account.client
