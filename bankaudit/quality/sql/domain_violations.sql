SELECT table_name, column_name, row_id, value AS bad_value, count(*) AS copies
FROM ({{_cells}}) JOIN ({{_domains}}) USING (table_name, column_name)
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
