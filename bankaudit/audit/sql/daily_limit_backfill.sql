SELECT customer_id, payment_date, count(*) AS payments, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM ({{_payments}})
WHERE registered AND payment_date IS NOT NULL
GROUP BY ALL HAVING sum(amount) > 20000000 AND NOT bool_or(strong)
