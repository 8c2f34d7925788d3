WITH dated AS (
    SELECT card_num, account_num, deleted_flg,
           CASE WHEN effective_from IS NULL THEN DATE '1900-01-01'
                WHEN effective_from = DATE '5999-12-01' THEN DATE '2024-04-07'
                ELSE effective_from END AS first_day
    FROM card_hist
    WHERE card_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_num, first_day
                               ORDER BY deleted_flg DESC, account_num DESC NULLS LAST) = 1
)
SELECT card_num, account_num, first_day AS effective_from,
       coalesce(lead(first_day) OVER (PARTITION BY card_num ORDER BY first_day) - 1,
                DATE '5999-12-01') AS effective_to,
       deleted_flg
FROM dated
