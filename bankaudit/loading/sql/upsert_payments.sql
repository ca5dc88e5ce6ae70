WITH sent AS (
    SELECT transaction_id, account_id, card_id, merchant_id, amount, transaction_date, transaction_type, status,
           device_id, auth_log_id
    FROM ({{_newest_messages}})
),
stored AS (SELECT DISTINCT * EXCLUDE (risk_tag, loaded_at) FROM payment_transaction)
SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN sent USING (transaction_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM sent EXCEPT FROM stored) SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (transaction_id)
