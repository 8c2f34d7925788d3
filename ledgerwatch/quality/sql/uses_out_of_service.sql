WITH uses AS (
    SELECT trans_id, trans_date, card_num, amt, terminal,
           unnest(['cards', 'terminals']) AS dimension, unnest([card_num, terminal]) AS entity_id
    FROM fact_transactions
    WHERE trans_date IS NOT NULL
),
versions AS (
    SELECT * REPLACE (if(dimension = 'cards', rtrim(entity_id, ' '), entity_id) AS entity_id)
    FROM ${all_versions}
)
SELECT trans_id, trans_date, card_num, amt, terminal, dimension
FROM uses SEMI JOIN versions USING (dimension, entity_id)
WHERE NOT EXISTS (FROM versions AS own
                  WHERE own.dimension = uses.dimension AND own.entity_id = uses.entity_id
                    AND deleted_flg = 0
                    AND trans_date::DATE BETWEEN effective_from AND effective_to)
