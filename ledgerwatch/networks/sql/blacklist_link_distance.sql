-- No shortest path is longer than its ring has members, which ends the walk.
WITH RECURSIVE steps AS MATERIALIZED ${client_links},
walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_barred, ring_size
    FROM ${barred_clients} JOIN ${client_identity_rings} USING (client_id)
    UNION
    SELECT linked_id, hops + 1, nearest_barred, ring_size
    FROM walks JOIN steps USING (client_id)
    WHERE hops + 1 < ring_size
)
SELECT client_id, hops, nearest_barred
FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_barred) = 1
