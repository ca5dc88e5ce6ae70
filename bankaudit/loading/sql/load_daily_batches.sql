SELECT table_name, loaded_at::DATE AS batch_date, count(DISTINCT row_id) AS stored_rows,
       min(row_id) AS min_id, max(row_id) AS max_id
FROM ({{_rows}}) GROUP BY ALL
