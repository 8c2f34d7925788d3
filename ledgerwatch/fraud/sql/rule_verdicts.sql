-- The four rules on the transactions of `dated`, each measured against its `day` and against the
-- blacklist entries up to its `listed_by`.
WITH placed AS (SELECT *, terminal_city AS city FROM ${versions_in_force})
SELECT *, CASE WHEN different_cities THEN 'different cities'
               WHEN invalid_passport THEN 'invalid passport'
               WHEN invalid_account THEN 'invalid account'
               WHEN selection_amount THEN 'selection amount' END AS event_type
FROM (SELECT *, moves AND gap_seconds < 3600 AS different_cities,
             coalesce(passport_valid_to < day, false) OR EXISTS (
                 FROM fact_blacklist
                 WHERE passport_num = held.passport_num AND entry_dt <= listed_by
             ) AS invalid_passport,
             coalesce(valid_to < day, false) AS invalid_account,
             falls AND span_seconds < 1200 AS selection_amount
      FROM ${with_neighbours} AS held)
