-- Each loaded transaction with the versions that were in force when it was made.
WITH dated AS (SELECT *, trans_date::DATE AS day FROM fact_transactions)
FROM ${versions_in_force}
