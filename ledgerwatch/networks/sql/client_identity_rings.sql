WITH RECURSIVE links AS MATERIALIZED ${client_links},
reached AS (
    SELECT client_id, client_id AS member FROM client_hist WHERE client_id IS NOT NULL
    UNION
    SELECT reached.client_id, linked_id FROM reached JOIN links ON links.client_id = member
)
SELECT client_id, min(member) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (member IN ${barred_clients}) AS barred_members
FROM reached
GROUP BY client_id
