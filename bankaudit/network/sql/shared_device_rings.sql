WITH RECURSIVE uses AS MATERIALIZED ({{_device_uses}}),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS linked_id FROM uses a JOIN uses b USING (device_id)),
reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    UNION SELECT linked_id, origin FROM reach JOIN links USING (customer_id) WHERE origin < linked_id
),
members AS (SELECT customer_id, min(origin) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT members.customer_id) AS ring_customers, count(DISTINCT device_id) AS ring_devices,
           count(DISTINCT device_id) FILTER (status IN ('Suspicious', 'Blocked')) AS untrusted_devices
    FROM members JOIN uses USING (customer_id) JOIN device USING (device_id) GROUP BY ALL
)
SELECT customer_id, rings.* FROM members JOIN rings USING (ring_id) WHERE ring_customers >= 2
