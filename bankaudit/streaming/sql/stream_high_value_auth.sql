SELECT DISTINCT transaction_id, amount, auth_log_id, loaded_at
FROM payment_transaction p
WHERE amount > 10000000 AND NOT EXISTS (
    FROM authentication_log l
    WHERE l.auth_log_id = p.auth_log_id AND auth_type IN ('OTP', 'Biometric')
      AND l.loaded_at BETWEEN p.loaded_at - INTERVAL 24 HOURS AND p.loaded_at + INTERVAL 24 HOURS
)
