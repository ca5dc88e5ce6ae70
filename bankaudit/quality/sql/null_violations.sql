SELECT table_name, column_name, row_id, count(*) AS copies FROM ({{_null_cells}}) GROUP BY ALL
