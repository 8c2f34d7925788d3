SELECT client_id, trans_id, card_num, trans_date, city,
       lead(card_num) OVER holder AS next_card_num,
       lead(trans_date) OVER holder AS next_date,
       lead(city) OVER holder AS next_city
FROM ${transactions_on_their_day}
LEFT JOIN ${terminal_cities} USING (terminal)
WHERE client_id IS NOT NULL
WINDOW holder AS (PARTITION BY client_id
                  ORDER BY trans_date, trans_id, card_num, oper_type, amt, oper_result, terminal)
QUALIFY city <> next_city AND next_date < trans_date + INTERVAL 1 HOUR
