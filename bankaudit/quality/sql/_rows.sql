-- Every delivered row's table, id and arrival.
SELECT 'bank_customer' AS table_name, 'customer_id' AS key_name, customer_id AS row_id, loaded_at
FROM bank_customer
UNION ALL SELECT 'bank_account', 'account_id', account_id, loaded_at FROM bank_account
UNION ALL SELECT 'bank_card', 'card_id', card_id, loaded_at FROM bank_card
UNION ALL SELECT 'merchant', 'merchant_id', merchant_id, loaded_at FROM merchant
UNION ALL SELECT 'device', 'device_id', device_id, loaded_at FROM device
UNION ALL SELECT 'authentication_log', 'auth_log_id', auth_log_id, loaded_at FROM authentication_log
UNION ALL SELECT 'payment_transaction', 'transaction_id', transaction_id, loaded_at FROM payment_transaction
UNION ALL SELECT 'fraud_alert', 'alert_id', alert_id, loaded_at FROM fraud_alert
