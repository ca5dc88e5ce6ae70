SELECT m.transaction_id, intake_id, if(p.transaction_id IS NULL, 'missing', 'different') AS outcome,
       if(p.transaction_id IS NULL, NULL, concat_ws(',',
           if(m.account_id IS DISTINCT FROM p.account_id, 'account_id', NULL),
           if(m.card_id IS DISTINCT FROM p.card_id, 'card_id', NULL),
           if(m.merchant_id IS DISTINCT FROM p.merchant_id, 'merchant_id', NULL),
           if(m.amount IS DISTINCT FROM p.amount, 'amount', NULL),
           if(m.transaction_date IS DISTINCT FROM p.transaction_date, 'transaction_date', NULL),
           if(m.transaction_type IS DISTINCT FROM p.transaction_type, 'transaction_type', NULL),
           if(m.status IS DISTINCT FROM p.status, 'status', NULL),
           if(m.device_id IS DISTINCT FROM p.device_id, 'device_id', NULL),
           if(m.auth_log_id IS DISTINCT FROM p.auth_log_id, 'auth_log_id', NULL)
       )) AS differing_columns,
       (m.amount - coalesce(p.amount, 0))::DECIMAL(25, 2) AS amount_gap
FROM ({{_newest_messages}}) m
LEFT JOIN (SELECT DISTINCT * FROM payment_transaction) p ON p.transaction_id = m.transaction_id
WHERE differing_columns IS DISTINCT FROM ''
