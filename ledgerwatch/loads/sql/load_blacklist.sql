SELECT *, false AS is_new FROM fact_blacklist
UNION ALL
SELECT *, true
FROM ${latest_blacklist_sheet}
WHERE entry_dt > (SELECT mark FROM ${feed_watermarks} WHERE feed = 'blacklist')
