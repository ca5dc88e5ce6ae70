SELECT table_name, column_name, row_id, parent_table, parent_id AS missing_id, count(*) AS copies
FROM ({{_links}})
WHERE parent_loaded_at IS NULL
GROUP BY ALL
