-- Each gateway message once, typed, with the first column for which it is rejected.
SELECT *, CASE
    WHEN account_id IS NULL THEN 'account_id'
    WHEN merchant_id IS NULL THEN 'merchant_id'
    WHEN amount IS NULL THEN 'amount'
    WHEN transaction_date IS NULL THEN 'transaction_date'
    WHEN coalesce(transaction_type, '') NOT IN ('Online', 'POS', 'ATM', 'Transfer', 'Refund') THEN 'transaction_type'
    WHEN coalesce(status, '') NOT IN ('Completed', 'Pending', 'Declined') THEN 'status'
END AS rejected_for
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '-?\d{1,13}(\.\d\d?)?')
                THEN amount_text::DECIMAL(15, 2) END AS amount,
           CASE WHEN strftime(TRY_CAST(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_text
                     AND length(date_text) = 19 AND date_text >= '0001'
                THEN date_text::TIMESTAMP END AS transaction_date
    FROM (SELECT DISTINCT * RENAME (amount AS amount_text, transaction_date AS date_text) FROM payment_intake)
)
