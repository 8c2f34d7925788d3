WITH history (entity_id) AS (FROM card_hist),
inserted AS (
    SELECT entity_id, max(account), effective_from
    FROM (SELECT card_num AS entity_id, account, coalesce(update_dt, create_dt) AS effective_from
          FROM bank_cards)
    ANTI JOIN history USING (entity_id, effective_from)
    WHERE entity_id IS NOT NULL AND effective_from IS NOT NULL
    GROUP BY entity_id, effective_from
)
SELECT * FROM ${spliced_history} AS spliced (card_num)
