-- The point-in-time report over the transactions up to the one day in `chosen`.
WITH so_far AS (FROM fact_transactions WHERE trans_date::DATE <= (FROM chosen))
FROM (WITH fact_transactions AS (FROM so_far)
      SELECT * REPLACE ((FROM chosen) AS report_dt) FROM ${fraud_report_point_in_time})
