SELECT trans_id, card_num, trans_date, amt, account_num, valid_to,
       (day - valid_to)::INTEGER AS days_expired
FROM ${transactions_on_their_day}
WHERE valid_to < day
