SELECT trans_id, card_num, trans_date, client_id, passport_num,
       EXISTS (FROM fact_blacklist
               WHERE passport_num = held.passport_num AND entry_dt <= held.day) AS blacklisted,
       coalesce(passport_valid_to < day, false) AS expired
FROM ${transactions_on_their_day} AS held
WHERE blacklisted OR expired
