SELECT table_name, column_name, value AS duplicate_value, count(*) AS occurrences
FROM ({{_unique_cells}})
GROUP BY ALL HAVING count(*) > 1
