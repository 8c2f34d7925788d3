WITH live AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address
    FROM terminal_hist
    WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0
)
SELECT listed.*,
       if(EXISTS (FROM live WHERE terminal_id = known.terminal), 'changed', 'returned') AS status,
       city AS warehouse_city,
       city IS DISTINCT FROM terminal_city AS city_differs
FROM (FROM ${latest_terminal_sheet} EXCEPT FROM live) AS listed
JOIN ${terminal_cities} AS known ON known.terminal = listed.terminal_id
