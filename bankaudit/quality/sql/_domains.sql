-- The allowed values of the enumerated columns.
SELECT * FROM (VALUES
    ('bank_customer', 'status', ['Active', 'Suspended', 'Inactive']),
    ('bank_account', 'account_type', ['Checking', 'Savings', 'Credit']),
    ('bank_account', 'status', ['Active', 'Frozen', 'Closed']),
    ('bank_card', 'card_type', ['Debit', 'Credit', 'Prepaid']),
    ('bank_card', 'status', ['Active', 'Blocked', 'Expired']),
    ('device', 'device_type', ['Mobile', 'Desktop', 'Tablet']),
    ('device', 'status', ['Trusted', 'Suspicious', 'Blocked']),
    ('device', 'risk_tag', ['Low', 'Medium', 'High']),
    ('authentication_log', 'auth_type', ['OTP', 'Biometric', 'Password']),
    ('authentication_log', 'status', ['Success', 'Failed', 'Pending']),
    ('authentication_log', 'risk_tag', ['Low', 'Medium', 'High']),
    ('payment_transaction', 'transaction_type', ['Online', 'POS', 'ATM', 'Transfer', 'Refund']),
    ('payment_transaction', 'status', ['Completed', 'Pending', 'Declined']),
    ('payment_transaction', 'risk_tag', ['Low', 'Medium', 'High']),
    ('fraud_alert', 'status', ['Open', 'Resolved', 'False']),
    ('fraud_alert', 'risk_tag', ['Low', 'Medium', 'High'])
) domains(table_name, column_name, allowed)
