WITH placed AS (
    SELECT trans_id, card_num, trans_date, city
    FROM fact_transactions JOIN ${terminal_cities} USING (terminal)
),
nearby AS (
    SELECT *, unnest([trans_date::DATE - 1, trans_date::DATE, trans_date::DATE + 1]) AS day
    FROM placed
)
SELECT *,
       (SELECT count(*)
        FROM nearby
        WHERE nearby.card_num = placed.card_num AND nearby.day = placed.trans_date::DATE
          AND nearby.city <> placed.city
          AND abs(epoch_us(nearby.trans_date) - epoch_us(placed.trans_date)) < 3600000000
       ) AS conflicts
FROM placed
WHERE conflicts > 0
