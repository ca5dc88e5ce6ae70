SELECT auth_log_id, if(update_id IS NULL, l.transaction_id, u.transaction_id) AS transaction_id,
       l.transaction_id AS previous_transaction_id, update_id IS NOT NULL AS was_updated
FROM authentication_log l LEFT JOIN auth_link_update u USING (auth_log_id)
QUALIFY row_number() OVER (PARTITION BY auth_log_id ORDER BY update_id DESC) = 1
