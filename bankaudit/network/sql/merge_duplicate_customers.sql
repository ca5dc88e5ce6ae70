WITH clusters AS ({{customer_identity_clusters}}),
mentions AS (
    SELECT 'bank_customer' AS table_name, customer_id AS row_id, customer_id FROM bank_customer
    UNION SELECT 'bank_account', account_id, customer_id FROM bank_account
    UNION SELECT 'device', device_id, customer_id FROM device
    UNION SELECT 'authentication_log', auth_log_id, customer_id FROM authentication_log
    UNION SELECT 'fraud_alert', alert_id, customer_id FROM fraud_alert
)
SELECT table_name, row_id, customer_id AS old_customer_id, cluster_id AS new_customer_id
FROM mentions JOIN clusters USING (customer_id)
WHERE customer_id <> cluster_id
