FROM (WITH chosen AS (SELECT DATE '2024-03-29') FROM ${report_up_to})
UNION ALL FROM (WITH chosen AS (SELECT DATE '2024-03-30') FROM ${report_up_to})
UNION ALL FROM (WITH chosen AS (SELECT DATE '2024-03-31') FROM ${report_up_to})
