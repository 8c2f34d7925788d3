WITH versions AS (FROM ${all_versions} WHERE entity_id IS NOT NULL),
sound AS (
    SELECT *, max(effective_to) OVER (
                  PARTITION BY dimension, entity_id ORDER BY effective_from, effective_to
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM versions
    WHERE effective_from <= effective_to
)
SELECT dimension, entity_id, problem, count(*) AS findings
FROM (SELECT dimension, entity_id, 'undated' AS problem FROM versions WHERE effective_from IS NULL
      UNION ALL
      SELECT dimension, entity_id, 'inverted' FROM versions WHERE effective_to < effective_from
      UNION ALL
      SELECT dimension, entity_id, 'starts at open end'
      FROM versions WHERE effective_from = DATE '5999-12-01'
      UNION ALL
      SELECT dimension, entity_id, 'several open'
      FROM versions WHERE effective_to = DATE '5999-12-01'
      QUALIFY count(*) OVER (PARTITION BY dimension, entity_id) > 1
      UNION ALL
      SELECT dimension, entity_id, 'overlap' FROM sound WHERE effective_from <= reach
      UNION ALL
      SELECT dimension, entity_id, 'gap' FROM sound WHERE effective_from > reach + 1)
GROUP BY dimension, entity_id, problem
