SELECT CASE grouping(event_day, city, event_type)
           WHEN 0 THEN 'day_city_type' WHEN 2 THEN 'day_type' WHEN 4 THEN 'city_type'
           WHEN 6 THEN 'type' ELSE 'all' END AS grain,
       event_day, city, event_type, count(*) AS alerts, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount
FROM (SELECT *, trans_date::DATE AS event_day FROM ${past_alerts})
LEFT JOIN ${terminal_cities} USING (terminal)
GROUP BY GROUPING SETS (
    (event_day, city, event_type), (event_day, event_type), (city, event_type), (event_type), ())
