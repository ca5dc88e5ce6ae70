WITH checks AS (
    SELECT row_number() OVER (ORDER BY table_number, ordinal) AS check_order, table_name, column_name,
           'Null Check' AS check_name
    FROM ({{_columns}}) WHERE null_checked
    UNION ALL
    SELECT 47 + position, split_part(subject, '.', 1), split_part(subject, '.', 2),
           CASE WHEN position <= 5 THEN 'Uniqueness Check'
                WHEN position = 6 THEN 'Format Check'
                ELSE 'Foreign Key Integrity' END
    FROM unnest([
        'bank_customer.email', 'bank_customer.cccd_passport', 'bank_account.account_number',
        'bank_card.card_number', 'device.device_fingerprint',
        'bank_customer.cccd_passport',
        'bank_account.customer_id', 'bank_card.account_id',
        'payment_transaction.account_id', 'payment_transaction.card_id', 'payment_transaction.merchant_id',
        'payment_transaction.device_id', 'payment_transaction.auth_log_id', 'device.customer_id',
        'authentication_log.customer_id', 'authentication_log.device_id', 'authentication_log.transaction_id',
        'fraud_alert.customer_id', 'fraud_alert.transaction_id', 'fraud_alert.device_id', 'fraud_alert.auth_log_id'
    ]) WITH ORDINALITY AS listed(subject, position)
),
offences AS (
    SELECT table_name, column_name, 'Null Check' AS check_name, copies FROM ({{null_violations}})
    UNION ALL SELECT table_name, column_name, 'Uniqueness Check', 1 FROM ({{duplicate_values}})
    UNION ALL SELECT 'bank_customer', 'cccd_passport', 'Format Check', 1 FROM ({{invalid_citizen_ids}})
    UNION ALL SELECT table_name, column_name, 'Foreign Key Integrity', copies FROM ({{orphan_rows}})
),
counted AS (
    SELECT checks.*, coalesce(sum(copies), 0)::BIGINT AS n
    FROM checks LEFT JOIN offences USING (table_name, column_name, check_name)
    GROUP BY ALL
)
SELECT check_order::INTEGER AS check_order, table_name, column_name, check_name,
       if(n > 0, 'FAIL', 'PASS') AS status,
       CASE check_name
           WHEN 'Null Check' THEN n || ' null values found'
           WHEN 'Uniqueness Check' THEN if(n > 0, n || ' duplicate values found', 'No duplicates')
           WHEN 'Format Check' THEN if(n > 0, n || ' invalid CCCD formats found', 'All CCCDs valid')
           ELSE n || ' invalid foreign keys found'
       END AS details,
       n AS violations
FROM counted
