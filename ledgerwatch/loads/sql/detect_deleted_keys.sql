SELECT dimension, entity_id, count(*) AS live_versions, max(effective_from) AS last_change
FROM ${all_versions}
ANTI JOIN (SELECT feed AS dimension, entity_id FROM ${source_rows}
           UNION ALL
           SELECT 'terminals', terminal_id FROM ${latest_terminal_sheet})
    USING (dimension, entity_id)
WHERE entity_id IS NOT NULL AND effective_to = DATE '5999-12-01' AND deleted_flg = 0
GROUP BY dimension, entity_id
