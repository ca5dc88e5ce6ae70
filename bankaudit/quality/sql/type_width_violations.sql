WITH messages AS ({{_messages}})
SELECT table_name, column_name, row_id, 'varchar(255)' AS declared_type, length(value)::INTEGER AS value_length
FROM ({{_cells}})
WHERE length(value) > 255 AND column_name NOT IN ('address', 'location')
UNION
SELECT 'payment_intake', 'amount', intake_id, 'decimal(15,2)', length(amount_text)::INTEGER
FROM messages WHERE amount_text IS NOT NULL AND amount IS NULL
UNION
SELECT 'payment_intake', 'transaction_date', intake_id, 'timestamp', length(date_text)::INTEGER
FROM messages WHERE date_text IS NOT NULL AND transaction_date IS NULL
