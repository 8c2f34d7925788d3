-- Each transaction of `dated` with the versions that are in force on its `day`.
SELECT dated.*, card.account_num, account.valid_to, client.client_id, client.passport_num,
       client.passport_valid_to, client.phone, place.terminal_city,
       concat(client.last_name, ' ', client.first_name, ' ', client.patronymic) AS fio
FROM dated
LEFT JOIN LATERAL (
    FROM card_hist
    WHERE rtrim(card_hist.card_num, ' ') = dated.card_num
      AND deleted_flg = 0 AND dated.day BETWEEN effective_from AND effective_to
    ORDER BY effective_from DESC, account_num DESC NULLS LAST
    LIMIT 1) AS card ON true
LEFT JOIN LATERAL (
    FROM account_hist
    WHERE account_hist.account_num = card.account_num
      AND deleted_flg = 0 AND dated.day BETWEEN effective_from AND effective_to
    ORDER BY effective_from DESC, valid_to DESC NULLS LAST, client DESC NULLS LAST
    LIMIT 1) AS account ON true
LEFT JOIN LATERAL (
    FROM client_hist
    WHERE client_hist.client_id = account.client
      AND deleted_flg = 0 AND dated.day BETWEEN effective_from AND effective_to
    ORDER BY effective_from DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
             patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST,
             passport_num DESC NULLS LAST, passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST
    LIMIT 1) AS client ON true
LEFT JOIN LATERAL (
    FROM terminal_hist
    WHERE terminal_hist.terminal_id = dated.terminal
      AND deleted_flg = 0 AND dated.day BETWEEN effective_from AND effective_to
    ORDER BY effective_from DESC, terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST
    LIMIT 1) AS place ON true
