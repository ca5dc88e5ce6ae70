WITH faulty AS MATERIALIZED (
    SELECT table_name, row_id FROM ({{_null_cells}})
    UNION ALL SELECT 'bank_customer', customer_id FROM ({{invalid_citizen_ids}})
    UNION ALL (
        SELECT table_name, row_id FROM ({{_unique_cells}})
        QUALIFY row_id > min(row_id) OVER (PARTITION BY table_name, column_name, value)
    )
),
customers AS (
    FROM bank_customer WHERE customer_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'bank_customer')
),
accounts AS (
    FROM bank_account SEMI JOIN customers USING (customer_id)
    WHERE account_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'bank_account')
),
cards AS (
    FROM bank_card SEMI JOIN accounts USING (account_id)
    WHERE card_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'bank_card')
),
merchants AS (FROM merchant WHERE merchant_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'merchant')),
devices AS (
    FROM device SEMI JOIN customers USING (customer_id)
    WHERE device_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'device')
),
logs AS (
    SELECT DISTINCT * FROM authentication_log SEMI JOIN customers USING (customer_id)
    WHERE auth_log_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'authentication_log')
),
payments AS (
    SELECT DISTINCT * FROM payment_transaction
    SEMI JOIN accounts USING (account_id) SEMI JOIN merchants USING (merchant_id)
    WHERE transaction_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'payment_transaction')
),
alerts AS (
    SELECT DISTINCT * FROM fraud_alert SEMI JOIN customers USING (customer_id)
    WHERE alert_id NOT IN (SELECT row_id FROM faulty WHERE table_name = 'fraud_alert')
),
delivered AS (SELECT table_name, count(DISTINCT row_id) AS ids FROM ({{_rows}}) GROUP BY ALL)
SELECT * FROM (
    WITH bank_customer AS (FROM customers), bank_account AS (FROM accounts), bank_card AS (FROM cards),
    merchant AS (FROM merchants), device AS (FROM devices),
    authentication_log AS (
        SELECT l.* REPLACE (d.device_id AS device_id, p.transaction_id AS transaction_id)
        FROM logs l
        LEFT JOIN devices d ON d.device_id = l.device_id
        LEFT JOIN payments p ON p.transaction_id = l.transaction_id
    ),
    payment_transaction AS (
        SELECT p.* REPLACE (c.card_id AS card_id, d.device_id AS device_id, l.auth_log_id AS auth_log_id)
        FROM payments p
        LEFT JOIN cards c ON c.card_id = p.card_id
        LEFT JOIN devices d ON d.device_id = p.device_id
        LEFT JOIN logs l ON l.auth_log_id = p.auth_log_id
    ),
    fraud_alert AS (
        SELECT a.* REPLACE (p.transaction_id AS transaction_id, d.device_id AS device_id, l.auth_log_id AS auth_log_id)
        FROM alerts a
        LEFT JOIN payments p ON p.transaction_id = a.transaction_id
        LEFT JOIN devices d ON d.device_id = a.device_id
        LEFT JOIN logs l ON l.auth_log_id = a.auth_log_id
    ),
    kept AS (SELECT table_name, count(*) AS ids FROM ({{_rows}}) GROUP BY ALL)
    SELECT * FROM ({{daily_run}})
    UNION ALL
    SELECT 'quarantine', table_number, table_name, NULL, NULL, NULL,
           coalesce(delivered.ids, 0) - coalesce(kept.ids, 0)
    FROM ({{_columns}}) LEFT JOIN delivered USING (table_name) LEFT JOIN kept USING (table_name)
    WHERE ordinal = 1
)
