SELECT p.transaction_id, l.auth_log_id, 'payment' AS claimed_by, l.transaction_id AS other_claim
FROM payment_transaction p JOIN authentication_log l ON l.auth_log_id = p.auth_log_id
WHERE l.transaction_id IS DISTINCT FROM p.transaction_id
UNION
SELECT p.transaction_id, l.auth_log_id, 'log', p.auth_log_id
FROM payment_transaction p JOIN authentication_log l ON l.transaction_id = p.transaction_id
WHERE p.auth_log_id IS DISTINCT FROM l.auth_log_id
