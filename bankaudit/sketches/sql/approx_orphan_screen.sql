SELECT DISTINCT column_name, missing_id FROM ({{orphan_rows}}) WHERE table_name = 'payment_transaction'
