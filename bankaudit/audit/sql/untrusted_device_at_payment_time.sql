SELECT * FROM (
    SELECT transaction_id, p.device_id,
           CASE WHEN change_id IS NULL THEN d.status WHEN NOT is_delete THEN c.status END AS status_then, change_id
    FROM payment_transaction p
    LEFT JOIN device d ON d.device_id = p.device_id
    LEFT JOIN device_change c ON c.device_id = p.device_id AND changed_at <= transaction_date
    WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1
)
WHERE status_then IN ('Suspicious', 'Blocked')
