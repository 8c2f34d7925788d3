-- The table `history` with the versions of `inserted` put in at their dates.
-- Both call their key `entity_id`, and `inserted` ends with `effective_from`.
WITH starts AS (
    SELECT entity_id, effective_from FROM history
    UNION ALL
    SELECT entity_id, effective_from FROM inserted
)
SELECT * REPLACE (coalesce(
           (SELECT min(inserted.effective_from) - 1
            FROM inserted
            WHERE inserted.entity_id = history.entity_id
              AND inserted.effective_from > history.effective_from
              AND inserted.effective_from <= history.effective_to),
           effective_to) AS effective_to)
FROM history
UNION ALL
SELECT *,
       coalesce((SELECT min(starts.effective_from) - 1
                 FROM starts
                 WHERE starts.entity_id = inserted.entity_id
                   AND starts.effective_from > inserted.effective_from), DATE '5999-12-01'),
       0
FROM inserted
