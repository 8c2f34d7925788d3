-- The loaded transactions with their terminal's city and their neighbours on the card.
WITH placed AS (FROM fact_transactions LEFT JOIN ${terminal_cities} USING (terminal))
FROM ${with_neighbours}
