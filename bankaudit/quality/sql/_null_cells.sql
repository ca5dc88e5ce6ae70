-- The nulls in null-checked columns.
SELECT * FROM ({{_cells}})
WHERE value IS NULL AND column_name NOT IN (
    'phone', 'address', 'category', 'location', 'ip_address', 'last_used', 'otp_code', 'biometric_data',
    'transaction_id', 'card_id', 'device_id', 'auth_log_id'
)
