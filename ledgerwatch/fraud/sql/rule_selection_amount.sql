SELECT trans_id, card_num, trans_date, amt, prev_amt, prevprev_amt, span_seconds
FROM ${card_neighbours}
WHERE falls AND span_seconds < 1200
