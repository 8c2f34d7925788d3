WITH unloaded AS (
    (SELECT feed, entity_id, change_dt FROM ${source_rows}
     UNION
     SELECT 'blacklist', passport_num, entry_dt FROM ${latest_blacklist_sheet})
    EXCEPT
    (SELECT dimension, entity_id, effective_from FROM ${all_versions} WHERE deleted_flg = 0
     UNION
     SELECT 'blacklist', passport_num, entry_dt FROM fact_blacklist)
)
SELECT feed, entity_id, change_dt, (mark - change_dt)::INTEGER AS days_behind
FROM unloaded JOIN ${feed_watermarks} USING (feed)
WHERE entity_id IS NOT NULL AND (change_dt IS NULL OR change_dt <= mark)
