SELECT device_id, device_status, count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
       min(transaction_date) AS first_payment_at, max(transaction_date) AS last_payment_at
FROM ({{_payments}}) WHERE device_finding GROUP BY ALL
