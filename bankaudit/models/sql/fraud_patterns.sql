WITH payments AS (
    SELECT *, EXISTS (FROM fraud_alert WHERE transaction_id = p.transaction_id AND status = 'Resolved') AS fraud
    FROM ({{_payments}}) p
),
matches AS (
    SELECT DISTINCT transaction_id, fraud,
           if(subset & 1 > 0, transaction_type, NULL) AS transaction_type,
           if(subset & 2 > 0, status, NULL) AS payment_status,
           if(subset & 4 > 0, amount > 10000000, NULL) AS high_value,
           if(subset & 8 > 0, category, NULL) AS category,
           if(subset & 16 > 0, device_status, NULL) AS device_status,
           if(subset & 32 > 0, auth_type, NULL) AS auth_type
    FROM (SELECT *, unnest(range(1, 64)) AS subset FROM payments)
)
SELECT transaction_type, payment_status, high_value, category, device_status, auth_type,
       count(*) FILTER (fraud) AS fraud_payments, count(*) AS all_payments,
       fraud_payments / all_payments / (SELECT avg(fraud::INTEGER) FROM payments) AS lift
FROM matches
WHERE coalesce(transaction_type, payment_status, high_value::VARCHAR, category, device_status, auth_type) IS NOT NULL
GROUP BY transaction_type, payment_status, high_value, category, device_status, auth_type
HAVING fraud_payments >= 2 AND fraud_payments * 50 >= (SELECT count(*) FILTER (fraud) FROM payments)
