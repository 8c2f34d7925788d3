WITH checked AS (
    SELECT *, coalesce(client_id IS NOT NULL AND effective_from <= effective_to, false) AS sound,
           dense_rank() OVER (ORDER BY client_id, last_name, first_name, patronymic, date_of_birth,
                                       passport_num, passport_valid_to, phone, deleted_flg) AS kind
    FROM client_hist
),
openers AS (
    FROM checked
    WHERE sound AND NOT EXISTS (FROM checked AS earlier
                                WHERE earlier.sound AND earlier.kind = checked.kind
                                  AND earlier.effective_from < checked.effective_from
                                  AND earlier.effective_to + 1 >= checked.effective_from)
),
assigned AS (
    SELECT * REPLACE ((SELECT max(openers.effective_from)
                       FROM openers
                       WHERE openers.kind = checked.kind
                         AND openers.effective_from <= checked.effective_from) AS effective_from)
    FROM checked
    WHERE sound
)
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
       phone, effective_from, max(effective_to) AS effective_to, deleted_flg,
       count(*) AS merged_rows
FROM assigned
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (sound, kind), 1 FROM checked WHERE NOT sound
