SELECT customer_id, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS payments, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, transaction_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({{_payments}}) WHERE registered AND transaction_date IS NOT NULL
)
GROUP BY ALL HAVING sum(amount) > 20000000 AND NOT bool_or(strong)
