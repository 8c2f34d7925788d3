-- The transactions that the point-in-time report labels.
SELECT card_num, trans_date, amt, terminal, event_type
FROM ${past_verdicts}
WHERE event_type IS NOT NULL
