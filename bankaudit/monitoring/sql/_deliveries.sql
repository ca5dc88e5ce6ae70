-- Every delivered row of the three logs, with its delay in microseconds.
SELECT *, date_trunc('hour', loaded_at) AS load_hour, epoch_us(loaded_at) - epoch_us(event_time) AS delay
FROM (
    SELECT 'authentication_log' AS table_name, auth_log_id AS id, auth_date AS event_time, loaded_at
    FROM authentication_log
    UNION ALL SELECT 'payment_transaction', transaction_id, transaction_date, loaded_at FROM payment_transaction
    UNION ALL SELECT 'fraud_alert', alert_id, alert_date, loaded_at FROM fraud_alert
)
