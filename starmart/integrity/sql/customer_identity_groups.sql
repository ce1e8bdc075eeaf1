WITH RECURSIVE contacts (customer_id, kind, detail) AS (
    SELECT customer_id, 'email',
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, detail) AS hub
    FROM contacts WHERE detail <> ''
), links (one, other) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
), grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
