WITH marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
                           + INTERVAL 24 HOUR AS opens
    FROM ${past_alerts}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS number
    FROM marked
)
SELECT card_num, min(trans_date) AS opened, max(trans_date) AS last_alert, count(*) AS alerts,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount,
       string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types
FROM numbered
GROUP BY card_num, number
