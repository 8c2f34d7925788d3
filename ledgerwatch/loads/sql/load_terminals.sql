WITH source (entity_id) AS ${latest_terminal_sheet},
versions (entity_id) AS (
    FROM terminal_hist
    UNION ALL
    SELECT *, DATE '2024-04-07', DATE '5999-12-01', 0
    FROM source ANTI JOIN terminal_hist ON terminal_id = entity_id
)
SELECT * FROM terminal_hist WHERE NOT EXISTS (FROM source)
UNION ALL
SELECT * FROM ${retired_versions} WHERE EXISTS (FROM source)
