SELECT DISTINCT transaction_id, amount, risk_tag, if(amount > 10000000, 'High', 'Low or Medium') AS expected_tag
FROM payment_transaction
WHERE amount > 10000000 AND risk_tag IS DISTINCT FROM 'High'
   OR amount <= 10000000 AND coalesce(risk_tag, '') NOT IN ('Low', 'Medium')
