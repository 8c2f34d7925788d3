SELECT different_cities, invalid_passport, invalid_account, selection_amount,
       count(*) AS transactions, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount
FROM ${past_verdicts}
GROUP BY ALL
