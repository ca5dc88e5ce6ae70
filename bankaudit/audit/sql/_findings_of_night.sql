-- What the three rules find in the rows that arrived before `night.until`, as of `night.as_of`.
WITH periods(since, until) AS (SELECT TIMESTAMP '-infinity', until FROM night),
{{_tables_in_periods}},
payments AS ({{_payments}})
SELECT 1 AS check_order, transaction_id AS subject_id, amount::DECIMAL(25, 2) AS amount
FROM payments WHERE high_value_finding
UNION ALL
SELECT 2, transaction_id, amount FROM payments WHERE device_finding
UNION ALL
SELECT 3, customer_id, sum(amount)::DECIMAL(25, 2)
FROM payments
WHERE registered AND transaction_date >= (SELECT as_of - INTERVAL 1 DAY FROM night)
GROUP BY customer_id HAVING sum(amount) > 20000000 AND NOT bool_or(strong)
