SELECT p.transaction_id, p.customer_id, amount, count(*) AS failed_attempts, max(auth_date) AS last_failure_at
FROM ({{_payments}}) p
JOIN (SELECT DISTINCT * FROM authentication_log WHERE status = 'Failed') l
    ON l.customer_id = p.customer_id
    AND auth_date >= transaction_date - INTERVAL 30 MINUTES AND auth_date < transaction_date
GROUP BY ALL HAVING count(*) >= 3
