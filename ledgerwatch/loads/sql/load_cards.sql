WITH history (entity_id) AS (FROM card_hist), source (entity_id) AS (FROM bank_cards)
SELECT * FROM ${merged_history} AS merged (card_num)
