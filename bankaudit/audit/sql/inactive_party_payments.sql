SELECT DISTINCT transaction_id, amount,
       coalesce(a.status IN ('Frozen', 'Closed'), false) AS account_inactive,
       coalesce(c.status IN ('Suspended', 'Inactive'), false) AS customer_inactive,
       coalesce(k.status IN ('Blocked', 'Expired'), false) AS card_inactive,
       coalesce(transaction_date::DATE > expiry_date, false) AS card_past_expiry
FROM payment_transaction p
LEFT JOIN bank_account a ON a.account_id = p.account_id
LEFT JOIN bank_customer c ON c.customer_id = a.customer_id
LEFT JOIN bank_card k ON k.card_id = p.card_id
WHERE p.status = 'Completed' AND (account_inactive OR customer_inactive OR card_inactive OR card_past_expiry)
