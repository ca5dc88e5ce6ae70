SELECT transaction_date::DATE AS payment_date, count(*) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (loaded_at > transaction_date + INTERVAL 24 HOURS) AS late_payments
FROM (SELECT DISTINCT * FROM payment_transaction) GROUP BY ALL
