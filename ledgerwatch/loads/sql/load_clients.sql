WITH history (entity_id) AS (FROM client_hist), source (entity_id) AS (FROM bank_clients)
SELECT * FROM ${merged_history} AS merged (client_id)
