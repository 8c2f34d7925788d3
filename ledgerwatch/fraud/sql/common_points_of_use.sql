SELECT terminal, count(DISTINCT card_num) AS cards,
       count(DISTINCT card_num) FILTER (
           trans_date < first_hit AND trans_date >= first_hit - INTERVAL 336 HOUR) AS hit_cards,
       hit_cards / cards AS hit_share
FROM fact_transactions
LEFT JOIN (SELECT card_num, min(trans_date) AS first_hit
           FROM ${rule_different_cities}
           GROUP BY card_num) USING (card_num)
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND terminal IS NOT NULL
GROUP BY terminal
HAVING hit_cards > 0
