SELECT passport_num, entry_dt
FROM blacklist_sheets
WHERE file_dt = (SELECT max(file_dt) FROM blacklist_sheets)
