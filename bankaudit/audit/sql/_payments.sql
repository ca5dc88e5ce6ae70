-- Each payment once, with what the rules need to know about it.
SELECT p.*, p.transaction_date::DATE AS payment_date,
       a.customer_id, c.customer_id IS NOT NULL AS registered,
       l.auth_type, d.status AS device_status, m.category,
       coalesce(l.auth_type IN ('OTP', 'Biometric'), false) AS strong,
       coalesce(p.amount > 10000000, false) AND NOT strong AS high_value_finding,
       coalesce(d.status IN ('Suspicious', 'Blocked'), false) AS device_finding
FROM (SELECT DISTINCT * FROM payment_transaction) p
LEFT JOIN (SELECT DISTINCT * FROM authentication_log) l ON l.auth_log_id = p.auth_log_id
LEFT JOIN bank_account a ON a.account_id = p.account_id
LEFT JOIN bank_customer c ON c.customer_id = a.customer_id
LEFT JOIN device d ON d.device_id = p.device_id
LEFT JOIN merchant m ON m.merchant_id = p.merchant_id
