SELECT *, count(*) AS copies
FROM (
    SELECT 'merchant' AS table_name, merchant_id AS row_id, risk_score FROM merchant
    UNION ALL SELECT 'fraud_alert', alert_id, risk_score FROM fraud_alert
)
WHERE risk_score NOT BETWEEN 0 AND 100
GROUP BY ALL
