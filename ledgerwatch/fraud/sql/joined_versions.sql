-- Every transaction with every version of its card, account, client and terminal, and every
-- listing of its passport. Rows of the histories that nothing refers to stay as well.
SELECT fact.*, has_card, has_account, has_client, has_blacklist, has_terminal,
       valid_to, holder.passport_num AS passport, passport_valid_to, phone, terminal_city,
       concat(last_name, ' ', first_name, ' ', patronymic) AS fio
FROM (SELECT *, true AS has_transaction FROM fact_transactions) AS fact
FULL JOIN (SELECT *, true AS has_card FROM card_hist) AS card
       ON rtrim(card.card_num, ' ') = fact.card_num
FULL JOIN (SELECT *, true AS has_account FROM account_hist) AS account USING (account_num)
FULL JOIN (SELECT *, true AS has_client FROM client_hist) AS holder ON client_id = client
LEFT JOIN (SELECT *, true AS has_blacklist FROM fact_blacklist) AS listing USING (passport_num)
FULL JOIN (SELECT *, true AS has_terminal FROM terminal_hist) AS place ON terminal_id = terminal
