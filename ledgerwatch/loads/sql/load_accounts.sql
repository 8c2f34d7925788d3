WITH history (entity_id) AS (FROM account_hist), source (entity_id) AS (FROM bank_accounts)
SELECT * FROM ${merged_history} AS merged (account_num)
