WITH periods AS (
    FROM ${all_versions}
    WHERE entity_id IS NOT NULL AND deleted_flg = 0 AND effective_from <= effective_to
),
borders AS (
    SELECT dimension, entity_id, effective_from AS change_dt FROM periods
    UNION
    SELECT dimension, entity_id, effective_to + 1 FROM periods
),
states AS (
    SELECT dimension, change_dt,
           bool_or(change_dt BETWEEN effective_from AND effective_to) AS today,
           bool_or(change_dt - 1 BETWEEN effective_from AND effective_to) AS yesterday
    FROM borders JOIN periods USING (dimension, entity_id)
    GROUP BY dimension, entity_id, change_dt
)
SELECT *, (sum(gained - lost) OVER (PARTITION BY dimension ORDER BY change_dt))::BIGINT AS active
FROM (SELECT dimension, change_dt,
             count(*) FILTER (today) AS gained, count(*) FILTER (yesterday) AS lost
      FROM states
      WHERE today <> yesterday AND change_dt < DATE '5999-12-01'
      GROUP BY dimension, change_dt)
