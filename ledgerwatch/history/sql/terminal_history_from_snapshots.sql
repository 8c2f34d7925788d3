WITH listed AS (
    FROM terminal_sheets
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, file_dt
        ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST,
                 terminal_address DESC NULLS LAST) = 1
),
days AS (
    SELECT file_dt, lead(file_dt) OVER (ORDER BY file_dt) AS next_sheet
    FROM (SELECT DISTINCT file_dt FROM terminal_sheets)
),
carried_over AS (
    SELECT listed.* REPLACE (next_sheet AS file_dt)
    FROM listed JOIN days ON days.file_dt = listed.file_dt
    WHERE next_sheet IS NOT NULL
),
starts AS (
    SELECT *, 0 AS deleted_flg FROM (FROM listed EXCEPT FROM carried_over)
    UNION ALL
    SELECT *, 1 FROM carried_over ANTI JOIN listed USING (terminal_id, file_dt)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_dt AS effective_from,
       coalesce(lead(file_dt) OVER (PARTITION BY terminal_id ORDER BY file_dt) - 1,
                DATE '5999-12-01') AS effective_to,
       deleted_flg
FROM starts
