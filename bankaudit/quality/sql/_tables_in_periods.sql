-- For a WITH clause: the eight tables with only the rows that arrived in one of `periods`.
bank_customer AS (FROM bank_customer SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
bank_account AS (FROM bank_account SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
bank_card AS (FROM bank_card SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
merchant AS (FROM merchant SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
device AS (FROM device SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
authentication_log AS (FROM authentication_log SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
payment_transaction AS (FROM payment_transaction SEMI JOIN periods ON loaded_at >= since AND loaded_at < until),
fraud_alert AS (FROM fraud_alert SEMI JOIN periods ON loaded_at >= since AND loaded_at < until)
