-- The loaded transactions together with all valid staged lines.
SELECT * FROM fact_transactions
UNION ALL
SELECT * EXCLUDE (file_name, file_dt, line_no) FROM ${valid_lines}
