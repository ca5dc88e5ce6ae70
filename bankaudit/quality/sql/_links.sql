-- Every non-null foreign key of every delivered row. parent_loaded_at is null if the parent is missing.
SELECT child.table_name, child.column_name, child.row_id, child.loaded_at,
       parent_table, TRY_CAST(child.value AS BIGINT) AS parent_id, parent.loaded_at AS parent_loaded_at
FROM ({{_cells}}) child
JOIN (VALUES
    ('customer_id', 'bank_customer'), ('account_id', 'bank_account'), ('card_id', 'bank_card'),
    ('merchant_id', 'merchant'), ('device_id', 'device'), ('auth_log_id', 'authentication_log'),
    ('transaction_id', 'payment_transaction')
) parents(column_name, parent_table) USING (column_name)
LEFT JOIN (SELECT DISTINCT * FROM ({{_rows}})) parent
    ON parent.table_name = parent_table AND parent.row_id = TRY_CAST(child.value AS BIGINT)
WHERE child.column_name <> child.key_name AND child.value IS NOT NULL
