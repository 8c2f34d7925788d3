-- The features by which cards are grouped into segments.
SELECT card_num, ln(count(*)) AS log_uses, avg(ln(amt::DOUBLE)) AS mean_log_amt,
       count(*) FILTER (oper_type = 'WITHDRAW') / count(*) AS cash_share,
       count(*) FILTER (hour(trans_date) < 6) / count(*) AS night_share
FROM fact_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0
GROUP BY card_num
