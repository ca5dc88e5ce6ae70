SELECT transaction_id, intake_id, account_id, merchant_id, amount, transaction_date, status, valid_messages
FROM ({{_newest_messages}})
