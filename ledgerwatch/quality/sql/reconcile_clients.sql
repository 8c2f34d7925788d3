WITH sides AS (
    SELECT client_id, in_source,
           coalesce(update_dt, create_dt)
               > (SELECT mark FROM ${feed_watermarks} WHERE feed = 'clients') AS pending,
           [last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
            passport_valid_to::VARCHAR, phone] AS attributes
    FROM (SELECT *, true AS in_source FROM bank_clients
          UNION ALL BY NAME
          SELECT *, false AS in_source
          FROM client_hist WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0)
    WHERE client_id IS NOT NULL
),
clients AS (
    SELECT client_id, coalesce(bool_or(pending), false) AS pending,
           list(DISTINCT attributes) FILTER (in_source) AS offered,
           list(DISTINCT attributes) FILTER (NOT in_source) AS live
    FROM sides
    GROUP BY client_id
),
compared AS (
    SELECT *, list_filter(['last_name', 'first_name', 'patronymic', 'date_of_birth',
                           'passport_num', 'passport_valid_to', 'phone'],
                          lambda name, n: offered[1][n] IS DISTINCT FROM live[1][n]) AS unequal
    FROM clients
)
SELECT client_id,
       CASE WHEN live IS NULL THEN 'only source'
            WHEN offered IS NULL THEN 'only warehouse'
            WHEN len(offered) > 1 OR len(live) > 1 THEN 'ambiguous'
            WHEN len(unequal) > 0 THEN 'differs'
            ELSE 'equal' END AS status,
       if(status = 'differs', array_to_string(unequal, ','), NULL) AS differing,
       pending
FROM compared
