SELECT terminal_id AS terminal, max(terminal_city) AS city FROM terminal_hist GROUP BY terminal_id
