SELECT transaction_id, customer_id, transaction_date,
       count(*) OVER span AS span_payments, (sum(amount) OVER span)::DECIMAL(25, 2) AS span_amount
FROM ({{_payments}})
WHERE registered AND transaction_date IS NOT NULL
WINDOW span AS (
    PARTITION BY customer_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
)
QUALIFY span_amount > 20000000 AND NOT bool_or(strong) OVER span
