SELECT table_name, column_name, ordinal, data_type, is_required, null_checked,
       EXISTS (
           FROM information_schema.columns stored
           WHERE stored.table_name = declared.table_name AND stored.column_name = declared.column_name
             AND stored.data_type = CASE declared.data_type
                 WHEN 'string' THEN 'VARCHAR' WHEN 'int' THEN 'INTEGER' WHEN 'timestamp_ntz' THEN 'TIMESTAMP'
                 ELSE upper(declared.data_type) END
       ) AS stored_as_declared
FROM ({{_columns}}) declared
