-- The 67 declared columns in order.
SELECT table_number, table_name, column_name, ordinal::INTEGER AS ordinal,
       CASE WHEN column_name LIKE '%\_id' ESCAPE '\' THEN 'bigint'
            WHEN column_name = 'risk_score' THEN 'int'
            WHEN column_name IN ('balance', 'amount') THEN 'decimal(15,2)'
            WHEN column_name IN ('date_of_birth', 'open_date', 'expiry_date') THEN 'date'
            WHEN column_name IN ('last_used', 'auth_date', 'transaction_date', 'alert_date') THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       is_required,
       is_required AND column_name NOT IN ('transaction_id', 'card_id', 'device_id', 'auth_log_id') AS null_checked
FROM (
    SELECT *, rtrim(entry, '?') AS column_name, entry NOT LIKE '%?' AS is_required
    FROM (VALUES
        (1, 'bank_customer', 'customer_id first_name last_name email phone? address? cccd_passport '
            || 'date_of_birth status'),
        (2, 'bank_account', 'account_id customer_id account_type account_number balance open_date status'),
        (3, 'bank_card', 'card_id account_id card_number card_type expiry_date cvv status'),
        (4, 'merchant', 'merchant_id merchant_name category? location? risk_score'),
        (5, 'device', 'device_id customer_id device_type device_fingerprint ip_address? last_used? status risk_tag'),
        (6, 'authentication_log', 'auth_log_id customer_id transaction_id? auth_type auth_date status '
            || 'otp_code? biometric_data? device_id? risk_tag'),
        (7, 'payment_transaction', 'transaction_id account_id card_id? merchant_id amount transaction_date '
            || 'transaction_type status device_id? auth_log_id? risk_tag'),
        (8, 'fraud_alert', 'alert_id transaction_id? customer_id device_id? auth_log_id? alert_type alert_date '
            || 'risk_score status risk_tag')
    ) declared(table_number, table_name, entries),
    unnest(string_split(entries, ' ')) WITH ORDINALITY AS listed(entry, ordinal)
)
