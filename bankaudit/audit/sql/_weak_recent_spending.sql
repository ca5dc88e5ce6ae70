-- The customers with payments since the start of the look-back, none of them strong.
SELECT customer_id, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM ({{_payments}})
WHERE registered AND transaction_date >= TIMESTAMP '2024-01-30'
GROUP BY ALL HAVING NOT bool_or(strong)
