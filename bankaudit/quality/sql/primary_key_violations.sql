SELECT table_name, row_id, count(*) AS occurrences FROM ({{_rows}}) GROUP BY ALL HAVING count(*) > 1
