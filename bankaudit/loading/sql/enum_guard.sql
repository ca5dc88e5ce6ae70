SELECT date_trunc('hour', received_at) AS batch_hour, count(*) AS batch_rows, count(error) AS bad_rows,
       count(error) = 0 AS committed, arg_min(error, intake_id) FILTER (error IS NOT NULL) AS error_message
FROM (
    SELECT DISTINCT intake_id, received_at, CASE
        WHEN coalesce(transaction_type, '') NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund')
        THEN 'Invalid payment_transaction.transaction_type: ' || coalesce(transaction_type, 'None')
            || '. Must be one of [''Online'', ''POS'', ''ATM'', ''Transfer'', ''Refund'']'
        WHEN coalesce(status, '') NOT IN ('Completed', 'Pending', 'Declined')
        THEN 'Invalid payment_transaction.status: ' || coalesce(status, 'None')
            || '. Must be one of [''Completed'', ''Pending'', ''Declined'']'
    END AS error
    FROM payment_intake
)
GROUP BY batch_hour
