WITH dated AS (
    SELECT DISTINCT rtrim(card_num, ' ') AS card_num, NULL::VARCHAR AS terminal,
           DATE '2024-03-31' AS day
    FROM card_hist
)
SELECT card_num, document, expires_on, (expires_on - day)::INTEGER AS days_left, client_id, phone
FROM (SELECT *, unnest(['account', 'passport']) AS document,
             unnest([valid_to, passport_valid_to]) AS expires_on
      FROM ${versions_in_force})
WHERE days_left BETWEEN 0 AND 30
