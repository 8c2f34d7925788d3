-- The transactions of `placed`, which have a `city`, with their neighbours on the card.
SELECT *, coalesce(city <> next_city, false) AS moves,
       coalesce(oper_result = 'SUCCESS' AND prev_result = 'REJECT' AND prevprev_result = 'REJECT'
                AND amt < prev_amt AND prev_amt < prevprev_amt, false) AS falls,
       (epoch_us(next_date) - epoch_us(trans_date)) // 1000000 AS gap_seconds,
       (epoch_us(trans_date) - epoch_us(prevprev_date)) // 1000000 AS span_seconds
FROM (SELECT *,
             lead(trans_id) OVER card AS next_trans_id,
             lead(city) OVER card AS next_city,
             lead(trans_date) OVER card AS next_date,
             lag(trans_date) OVER card AS prev_date,
             lag(amt) OVER card AS prev_amt,
             lag(oper_result) OVER card AS prev_result,
             lag(trans_date, 2) OVER card AS prevprev_date,
             lag(amt, 2) OVER card AS prevprev_amt,
             lag(oper_result, 2) OVER card AS prevprev_result
      FROM placed
      WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
      WINDOW card AS (PARTITION BY card_num
                      ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal))
