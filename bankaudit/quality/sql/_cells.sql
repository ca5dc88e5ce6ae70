-- Every declared value of every delivered row, as text.
SELECT 'bank_customer' AS table_name, 'customer_id' AS key_name, *
FROM (SELECT customer_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM bank_customer)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'bank_account' AS table_name, 'account_id' AS key_name, *
FROM (SELECT account_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM bank_account)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'bank_card' AS table_name, 'card_id' AS key_name, *
FROM (SELECT card_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM bank_card)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'merchant' AS table_name, 'merchant_id' AS key_name, *
FROM (SELECT merchant_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM merchant)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'device' AS table_name, 'device_id' AS key_name, *
FROM (SELECT device_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM device)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'authentication_log' AS table_name, 'auth_log_id' AS key_name, *
FROM (SELECT auth_log_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM authentication_log)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'payment_transaction' AS table_name, 'transaction_id' AS key_name, *
FROM (SELECT transaction_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM payment_transaction)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL
SELECT 'fraud_alert' AS table_name, 'alert_id' AS key_name, *
FROM (SELECT alert_id AS row_id, loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM fraud_alert)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
