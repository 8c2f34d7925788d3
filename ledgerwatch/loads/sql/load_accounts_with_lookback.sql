WITH history (entity_id) AS (FROM account_hist),
inserted AS (
    SELECT *
    FROM (SELECT account AS entity_id, valid_to, client,
                 coalesce(update_dt, create_dt) AS effective_from
          FROM bank_accounts)
    ANTI JOIN history USING (entity_id, effective_from)
    WHERE entity_id IS NOT NULL
      AND effective_from > (SELECT mark - 7 FROM ${feed_watermarks} WHERE feed = 'accounts')
    QUALIFY row_number() OVER (PARTITION BY entity_id, effective_from
                               ORDER BY valid_to DESC NULLS LAST, client DESC NULLS LAST) = 1
)
SELECT * FROM ${spliced_history} AS spliced (account_num)
