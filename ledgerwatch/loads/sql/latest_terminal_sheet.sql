SELECT * EXCLUDE (file_dt)
FROM terminal_sheets
WHERE file_dt = (SELECT max(file_dt) FROM terminal_sheets)
