SELECT feed, entity_id, link, change_dt AS effective_from, DATE '5999-12-01' AS effective_to,
       0 AS deleted_flg,
       coalesce(max(change_dt) OVER (PARTITION BY feed), DATE '1900-01-01') AS last_update_dt
FROM ${source_rows}
