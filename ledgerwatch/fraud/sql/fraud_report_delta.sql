WITH everything AS ${transactions_with_staged}
SELECT trans_id, card_num, event_dt, event_type,
       count(*) FILTER (NOT is_new) AS old_alerts, count(*) FILTER (is_new) AS new_alerts
FROM (SELECT *, false AS is_new FROM ${fraud_report_point_in_time}
      UNION ALL
      FROM (WITH fact_transactions AS (FROM everything)
            SELECT *, true FROM ${fraud_report_point_in_time}))
GROUP BY trans_id, card_num, event_dt, event_type
HAVING old_alerts <> new_alerts
