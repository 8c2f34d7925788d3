-- Each city's count on the days of the forecast, and its count a week before each.
SELECT city, DATE '2024-03-25' + ahead AS trans_day,
       count(*) FILTER (day = ahead) AS actual, count(*) FILTER (day = ahead - 7) AS week_ago
FROM (SELECT city, trans_date::DATE - DATE '2024-03-25' AS day,
             unnest([0, 1, 2, 3, 4, 5, 6]) AS ahead
      FROM fact_transactions JOIN ${terminal_cities} USING (terminal)
      WHERE city IS NOT NULL)
GROUP BY city, trans_day
HAVING min(day) < 0
