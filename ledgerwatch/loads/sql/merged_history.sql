-- The table `history` after a load from `source`. Both call their key `entity_id`.
WITH fresh AS (
    SELECT * EXCLUDE (create_dt, update_dt), coalesce(update_dt, create_dt) AS effective_from,
           DATE '5999-12-01' AS effective_to, 0 AS deleted_flg
    FROM source
    WHERE coalesce(update_dt, create_dt) > (
        SELECT coalesce(max(effective_from), DATE '1900-01-01') FROM history WHERE deleted_flg = 0)
),
versions AS (
    SELECT * REPLACE (coalesce(
               (SELECT min(later.effective_from) - 1
                FROM fresh AS later
                WHERE later.entity_id = version.entity_id
                  AND later.effective_from > version.effective_from
                  AND version.effective_to = DATE '5999-12-01'),
               effective_to) AS effective_to)
    FROM (FROM history UNION ALL FROM fresh) AS version
)
FROM ${retired_versions}
