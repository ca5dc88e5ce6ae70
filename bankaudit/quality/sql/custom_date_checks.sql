SELECT check_name, table_name, if(violations > 0, 'FAIL', 'PASS') AS status, violations
FROM (
    SELECT 'Customer Age' AS check_name, 'bank_customer' AS table_name, count(*) AS violations
    FROM bank_customer
    WHERE 2024 - year(date_of_birth) - (month(date_of_birth) > 1)::INTEGER NOT BETWEEN 18 AND 80
    UNION ALL
    SELECT 'Future Payment', 'payment_transaction', count(*)
    FROM payment_transaction WHERE transaction_date > loaded_at
    UNION ALL
    SELECT 'Payment Before Opening', 'payment_transaction', count(*)
    FROM payment_transaction JOIN bank_account USING (account_id) WHERE transaction_date < open_date
    UNION ALL
    SELECT 'Alert Before Payment', 'fraud_alert', count(*)
    FROM fraud_alert a
    WHERE EXISTS (FROM payment_transaction WHERE transaction_id = a.transaction_id AND transaction_date > alert_date)
)
