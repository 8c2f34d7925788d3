SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY alerts DESC, terminal))::INTEGER AS place,
       terminal, alerts, transactions, alerts / transactions AS alert_share
FROM (SELECT terminal, count(*) AS alerts FROM ${past_alerts} GROUP BY terminal)
JOIN (SELECT terminal, count(*) AS transactions FROM fact_transactions GROUP BY terminal)
    USING (terminal)
JOIN ${terminal_cities} USING (terminal)
WHERE city IS NOT NULL
QUALIFY place <= 10
