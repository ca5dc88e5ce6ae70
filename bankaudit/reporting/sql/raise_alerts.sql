WITH payments AS (FROM ({{_payments}}) WHERE customer_id IS NOT NULL),
findings AS (
    SELECT *, 'Unusual Activity' AS alert_type FROM payments WHERE high_value_finding
    UNION ALL SELECT *, 'Suspicious Device' FROM payments WHERE device_finding
)
SELECT transaction_id, alert_type,
       (SELECT coalesce(max(alert_id), 0) FROM fraud_alert)
           + row_number() OVER (ORDER BY transaction_id, alert_type) AS alert_id,
       customer_id, device_id, auth_log_id, TIMESTAMP '2024-01-31' AS alert_date, 'Open' AS status
FROM findings ANTI JOIN fraud_alert USING (transaction_id, alert_type)
