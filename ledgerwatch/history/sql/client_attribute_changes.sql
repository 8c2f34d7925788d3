WITH versions AS (
    FROM client_hist
    WHERE client_id IS NOT NULL AND effective_from IS NOT NULL AND deleted_flg = 0
    QUALIFY row_number() OVER (
        PARTITION BY client_id, effective_from
        ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, passport_num DESC NULLS LAST,
                 passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) = 1
),
attributes AS (
    SELECT client_id, effective_from AS changed_on,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
                   'passport_valid_to', 'phone']) AS attribute,
           unnest([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
                   passport_valid_to::VARCHAR, phone]) AS new_value
    FROM versions
)
SELECT client_id, changed_on, attribute, lag(new_value) OVER in_order AS old_value, new_value
FROM attributes
WINDOW in_order AS (PARTITION BY client_id, attribute ORDER BY changed_on)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
