SELECT * EXCLUDE (file_dt, line_no)
FROM ${valid_lines} AS line
WHERE trans_id IS NOT NULL
  AND NOT EXISTS (FROM fact_transactions AS loaded WHERE loaded.trans_id = line.trans_id)
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY file_dt, file_name, line_no) = 1
