SELECT passport_num, entry_dt
FROM ${latest_blacklist_sheet}
WHERE passport_num IS NOT NULL
  AND entry_dt <= (SELECT mark FROM ${feed_watermarks} WHERE feed = 'blacklist')
EXCEPT
SELECT passport_num, entry_dt FROM fact_blacklist
