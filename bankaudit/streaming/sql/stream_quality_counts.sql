SELECT date_trunc('hour', p.loaded_at) AS load_hour, count(*) AS row_count,
       count(*) FILTER (
           p.account_id IS NULL OR p.merchant_id IS NULL OR amount IS NULL OR transaction_date IS NULL
           OR transaction_type IS NULL OR p.status IS NULL OR risk_tag IS NULL
       ) AS null_rows,
       count(*) FILTER (
           transaction_type NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund')
           OR p.status NOT IN ('Completed', 'Pending', 'Declined') OR risk_tag NOT IN ('Low', 'Medium', 'High')
       ) AS bad_value_rows,
       count(*) FILTER (
           p.account_id IS DISTINCT FROM a.account_id OR p.merchant_id IS DISTINCT FROM m.merchant_id
       ) AS orphan_rows,
       if(null_rows + bad_value_rows + orphan_rows > 0, 'FAIL', 'PASS') AS status
FROM payment_transaction p
LEFT JOIN bank_account a ON a.account_id = p.account_id
LEFT JOIN merchant m ON m.merchant_id = p.merchant_id
GROUP BY load_hour
