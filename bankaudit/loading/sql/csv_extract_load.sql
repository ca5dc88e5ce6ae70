SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(value) AS null_count,
       if(data_type = 'string', coalesce(sum(length(value)), 0), NULL)::BIGINT AS total_length,
       0::BIGINT AS changed_ids
FROM ({{_columns}}) LEFT JOIN ({{_cells}}) USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
