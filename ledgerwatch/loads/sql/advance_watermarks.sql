WITH offered AS (
    SELECT feed, change_dt FROM ${source_rows}
    UNION ALL SELECT 'blacklist', entry_dt FROM ${latest_blacklist_sheet}
    UNION ALL SELECT 'transactions', trans_date::DATE FROM ${valid_lines}
)
SELECT marks.feed, mark AS old_mark, count(offered.feed) AS staged_rows,
       coalesce(max(change_dt), mark) AS new_mark
FROM ${feed_watermarks} AS marks
LEFT JOIN offered ON offered.feed = marks.feed AND (change_dt > mark OR marks.feed = 'transactions')
GROUP BY marks.feed, mark
