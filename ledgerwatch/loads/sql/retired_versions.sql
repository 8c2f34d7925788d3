-- The table `versions` after the keys that `source` lacks have been deleted on the run date.
WITH checked AS (
    SELECT *, effective_to = DATE '5999-12-01' AND deleted_flg = 0
              AND NOT EXISTS (FROM source WHERE source.entity_id = versions.entity_id) AS gone
    FROM versions
)
SELECT * EXCLUDE (gone) FROM checked WHERE NOT gone
UNION ALL
SELECT * EXCLUDE (gone) REPLACE (greatest(effective_from, DATE '2024-04-06') AS effective_to)
FROM checked WHERE gone
UNION ALL
SELECT * EXCLUDE (gone) REPLACE (DATE '2024-04-07' AS effective_from, 1 AS deleted_flg)
FROM checked WHERE gone
