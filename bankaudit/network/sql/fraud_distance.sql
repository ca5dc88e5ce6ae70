WITH RECURSIVE uses AS MATERIALIZED ({{_device_uses}}),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS linked_id FROM uses a JOIN uses b USING (device_id)),
paths(customer_id, source_customer_id, hops) USING KEY (customer_id, source_customer_id) AS (
    SELECT DISTINCT customer_id, customer_id, 0
    FROM fraud_alert SEMI JOIN bank_customer USING (customer_id) WHERE status = 'Resolved'
    UNION ALL
    SELECT DISTINCT linked_id, paths.source_customer_id, paths.hops + 1
    FROM paths JOIN links USING (customer_id)
    ANTI JOIN recurring.paths known
        ON known.customer_id = linked_id AND known.source_customer_id = paths.source_customer_id
)
SELECT customer_id, hops, source_customer_id FROM paths
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY hops, source_customer_id) = 1
