-- The frames are in microseconds, each one short of its window's length.
SELECT trans_id, card_num, trans_date,
       count(*) FILTER (oper_result = 'REJECT')
           OVER (card RANGE 1199999999 PRECEDING) AS rejects_20m,
       count(*) OVER (card RANGE 3599999999 PRECEDING) AS uses_1h,
       coalesce(sum(amt) OVER (card RANGE 86399999999 PRECEDING), 0)::DECIMAL(20, 2) AS amount_24h
FROM fact_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY epoch_us(trans_date))
