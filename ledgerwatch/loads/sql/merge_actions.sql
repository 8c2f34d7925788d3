-- The table `old` after a load from `new`, with what the load did to each version.
WITH history AS (
    SELECT entity_id, link, effective_to AS old_end, deleted_flg AS old_flag,
           effective_from, effective_to, deleted_flg
    FROM old
), source AS (
    SELECT entity_id, link, NULL::DATE AS old_end, NULL::INT AS old_flag, create_dt, update_dt
    FROM new
)
SELECT entity_id, link, effective_from, effective_to, deleted_flg,
       CASE WHEN deleted_flg = 1 AND old_flag IS DISTINCT FROM 1 THEN 'deleted'
            WHEN old_flag IS NULL THEN 'added'
            WHEN effective_to <> old_end THEN 'ended'
            ELSE 'kept' END AS action
FROM ${merged_history}
