WITH limits AS (
    SELECT rule_name, unnest([5, 10, 20, 30, 60, 120]) AS limit_minutes
    FROM (VALUES ('different cities'), ('selection amount')) AS rules (rule_name)
),
sequenced AS ${card_neighbours},
found AS (
    SELECT 'different cities' AS kind, card_num, gap_seconds AS elapsed FROM sequenced WHERE moves
    UNION ALL
    SELECT 'selection amount', card_num, span_seconds FROM sequenced WHERE falls
)
SELECT rule_name, limit_minutes, count(card_num) AS hits, count(DISTINCT card_num) AS cards
FROM limits LEFT JOIN found ON kind = rule_name AND elapsed < limit_minutes * 60
GROUP BY rule_name, limit_minutes
