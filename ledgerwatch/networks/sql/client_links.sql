-- Every pair of clients that share a passport or a phone, in both directions.
WITH papers AS (
    SELECT client_id, 'passport' AS kind, passport_num AS paper FROM client_hist
    UNION
    SELECT client_id, 'phone', phone FROM client_hist
)
SELECT DISTINCT one.client_id, other.client_id AS linked_id
FROM papers AS one JOIN papers AS other USING (kind, paper)
WHERE one.client_id <> other.client_id
