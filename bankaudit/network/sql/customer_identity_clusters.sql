WITH RECURSIVE identifiers AS (
    FROM (
        SELECT customer_id, lower(trim(email, ' ')) AS email,
               regexp_replace(cccd_passport, '[^0-9]', '', 'g') AS citizen_id,
               regexp_replace(phone, '[^0-9]', '', 'g') AS phone
        FROM bank_customer
    ) UNPIVOT (value FOR kind IN (email, citizen_id, phone))
    WHERE value <> ''
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS linked_id FROM identifiers a JOIN identifiers b USING (kind, value)
),
reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM bank_customer
    UNION SELECT linked_id, origin FROM reach JOIN links USING (customer_id) WHERE origin < linked_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
