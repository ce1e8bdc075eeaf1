SELECT group_id, count(*) AS group_size,
       last(first_name ORDER BY customer_id) AS first_name,
       last(last_name ORDER BY customer_id) AS last_name,
       last(phone ORDER BY customer_id) FILTER (trim(phone, ' ') <> '') AS phone,
       last(email ORDER BY customer_id) FILTER (trim(email, ' ') <> '') AS email,
       last(street ORDER BY address_parts, customer_id) AS street,
       last(city ORDER BY address_parts, customer_id) AS city,
       last(state ORDER BY address_parts, customer_id) AS state,
       last(zip_code ORDER BY address_parts, customer_id) AS zip_code
FROM (
    SELECT *, len([part FOR part IN [street, city, state, zip_code] IF trim(part, ' ') <> ''])
        AS address_parts
    FROM customers JOIN ${customer_identity_groups} USING (customer_id)
)
GROUP BY group_id
