-- The values of the unique columns.
SELECT * FROM ({{_cells}})
WHERE column_name IN ('email', 'cccd_passport', 'account_number', 'card_number', 'device_fingerprint')
