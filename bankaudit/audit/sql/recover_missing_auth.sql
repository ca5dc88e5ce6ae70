SELECT p.transaction_id, l.auth_log_id, l.auth_type,
       (epoch_us(transaction_date) - epoch_us(auth_date)) // 1000000 AS lead_seconds
FROM ({{_payments}}) p
JOIN authentication_log l
    ON l.customer_id = p.customer_id AND auth_date BETWEEN transaction_date - INTERVAL 5 MINUTES AND transaction_date
WHERE p.auth_log_id IS NULL AND l.status = 'Success' AND l.transaction_id IS NULL
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY auth_date DESC, l.auth_log_id DESC) = 1
