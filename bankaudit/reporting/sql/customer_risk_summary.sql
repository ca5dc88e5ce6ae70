WITH payments AS ({{_payments}}), breaches AS ({{daily_limit_backfill}})
SELECT c.customer_id, count(p.transaction_id) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (high_value_finding) AS high_value_findings,
       count(*) FILTER (device_finding) AS device_findings,
       (SELECT count(*) FROM breaches WHERE customer_id = c.customer_id) AS breach_days,
       (SELECT count(DISTINCT auth_log_id) FROM authentication_log
        WHERE customer_id = c.customer_id AND status = 'Failed') AS failed_auths,
       (SELECT count(DISTINCT alert_id) FROM fraud_alert
        WHERE customer_id = c.customer_id AND status = 'Open') AS open_alerts
FROM bank_customer c LEFT JOIN payments p ON p.customer_id = c.customer_id
GROUP BY c.customer_id
