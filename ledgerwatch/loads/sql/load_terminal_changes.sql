WITH source (entity_id) AS ${latest_terminal_sheet},
listed AS (
    FROM source
    WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_id
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST,
                 terminal_address DESC NULLS LAST) = 1
),
changed AS (
    FROM listed
    EXCEPT
    SELECT terminal_id, terminal_type, terminal_city, terminal_address
    FROM terminal_hist
    WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0
),
versions (entity_id) AS (
    SELECT * REPLACE (
        CASE WHEN effective_to <> DATE '5999-12-01' THEN effective_to
             WHEN deleted_flg = 0 AND EXISTS (
                      FROM listed
                      WHERE entity_id = old.terminal_id
                        AND [listed.terminal_type, listed.terminal_city, listed.terminal_address]
                            IS DISTINCT FROM
                            [old.terminal_type, old.terminal_city, old.terminal_address])
                 THEN greatest(effective_from, DATE '2024-04-06')
             WHEN effective_from < DATE '2024-04-07'
                  AND terminal_id IN (SELECT entity_id FROM changed) THEN DATE '2024-04-06'
             ELSE effective_to END AS effective_to)
    FROM terminal_hist AS old
    UNION ALL
    SELECT *, DATE '2024-04-07', DATE '5999-12-01', 0 FROM changed
)
SELECT * FROM terminal_hist WHERE NOT EXISTS (FROM source)
UNION ALL
SELECT * FROM ${retired_versions} WHERE EXISTS (FROM source)
