WITH keyed AS (
    SELECT 'bank_' || feed AS table_name,
           CASE feed WHEN 'cards' THEN 'card_num' WHEN 'accounts' THEN 'account'
                     ELSE 'client_id' END AS column_name,
           nullif(entity_id, '') AS entity_id, NULL::DATE AS file_dt, change_dt IS NULL AS undated
    FROM ${source_rows}
    UNION ALL
    SELECT 'terminal_sheets', 'terminal_id', nullif(terminal_id, ''), file_dt, false
    FROM terminal_sheets
),
texts AS (
    SELECT 'bank_cards' AS table_name, name, value FROM (UNPIVOT bank_cards ON card_num, account)
    UNION ALL
    SELECT 'bank_accounts', name, value FROM (UNPIVOT bank_accounts ON account, client)
    UNION ALL
    SELECT 'bank_clients', name, value
    FROM (UNPIVOT bank_clients ON client_id, last_name, first_name, patronymic, passport_num, phone)
    UNION ALL
    SELECT 'terminal_sheets', name, value
    FROM (UNPIVOT terminal_sheets ON terminal_id, terminal_type, terminal_city, terminal_address)
)
SELECT table_name, column_name, problem, count(*) AS bad_rows
FROM (SELECT table_name, column_name, 'missing key' AS problem FROM keyed WHERE entity_id IS NULL
      UNION ALL
      SELECT table_name, column_name, 'repeated key' FROM keyed WHERE entity_id IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY table_name, entity_id, file_dt) > 1
      UNION ALL
      SELECT table_name, 'update_dt', 'no change date' FROM keyed WHERE undated
      UNION ALL
      SELECT table_name, name, 'too long'
      FROM texts
      WHERE length(value) > CASE
          WHEN name = 'passport_num' THEN 15
          WHEN name IN ('card_num', 'account', 'client', 'client_id', 'phone') THEN 20
          WHEN name = 'terminal_id' THEN 50
          ELSE 100 END)
GROUP BY table_name, column_name, problem
