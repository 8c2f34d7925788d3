SELECT trans_id, card_num, trans_date, amt, oper_result, city, next_city, next_date,
       prev_date, prev_amt, prev_result, prevprev_date, prevprev_amt, prevprev_result
FROM ${card_neighbours}
