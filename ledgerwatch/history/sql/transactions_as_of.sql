SELECT trans_id, trans_date, card_num, amt, account_num, valid_to, client_id, passport_num,
       passport_valid_to, terminal_city
FROM ${transactions_on_their_day}
