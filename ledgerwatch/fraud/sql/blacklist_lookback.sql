WITH newly_barred AS (
    SELECT passport_num, min(entry_dt) AS entry_dt
    FROM ${latest_blacklist_sheet} ANTI JOIN fact_blacklist USING (passport_num)
    WHERE passport_num IS NOT NULL
    GROUP BY passport_num
)
SELECT passport_num, entry_dt, count(card_num) AS transactions, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amt,
       max(trans_date) AS last_used
FROM newly_barred LEFT JOIN ${transactions_on_their_day} USING (passport_num)
GROUP BY passport_num, entry_dt
