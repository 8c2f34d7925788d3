SELECT trans_id, card_num, trans_date, city, next_trans_id, next_city, gap_seconds
FROM ${card_neighbours}
WHERE moves AND gap_seconds < 3600
