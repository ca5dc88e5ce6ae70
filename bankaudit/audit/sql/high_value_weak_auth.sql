SELECT transaction_id, amount, auth_log_id, auth_type FROM ({{_payments}}) WHERE high_value_finding
