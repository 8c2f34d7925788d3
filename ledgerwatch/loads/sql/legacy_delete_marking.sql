WITH gone AS (
    FROM card_hist ANTI JOIN bank_cards USING (card_num)
    WHERE effective_to = DATE '5999-12-01' AND deleted_flg = 0
)
SELECT * FROM card_hist ANTI JOIN gone USING (card_num)
UNION ALL
SELECT * REPLACE (DATE '5999-12-01' AS effective_to) FROM card_hist SEMI JOIN gone USING (card_num)
UNION ALL
SELECT * REPLACE (DATE '5999-12-01' AS effective_from, 1 AS deleted_flg) FROM gone
