-- The typed fields of the lines that can be loaded.
SELECT nullif(field[1], '') AS trans_id,
       TRY_CAST(field[2] AS TIMESTAMP) AS trans_date,
       nullif(field[4], '') AS card_num,
       nullif(field[5], '') AS oper_type,
       TRY_CAST(replace(field[3], ',', '.') AS DECIMAL(10, 2)) AS amt,
       nullif(field[6], '') AS oper_result,
       nullif(field[7], '') AS terminal,
       file_name, file_dt, line_no
FROM ${checked_lines}
WHERE reason IS NULL
