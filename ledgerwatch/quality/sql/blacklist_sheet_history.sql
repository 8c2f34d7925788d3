WITH days AS (SELECT DISTINCT file_dt FROM blacklist_sheets),
entries AS (
    SELECT passport_num, entry_dt, min(file_dt) AS first_seen, max(file_dt) AS last_seen,
           count(DISTINCT file_dt) AS sheets
    FROM blacklist_sheets
    WHERE passport_num IS NOT NULL
    GROUP BY passport_num, entry_dt
)
SELECT *, EXISTS (FROM days WHERE file_dt > last_seen) AS withdrawn,
       EXISTS (FROM days WHERE file_dt >= entry_dt AND file_dt < first_seen) AS backdated
FROM entries
