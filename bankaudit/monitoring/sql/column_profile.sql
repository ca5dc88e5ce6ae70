SELECT table_name, column_name,
       coalesce(sum(holders), 0)::BIGINT AS row_count,
       coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count,
       (min(length(value)) FILTER (data_type = 'string'))::INTEGER AS min_length,
       (max(length(value)) FILTER (data_type = 'string'))::INTEGER AS max_length
FROM ({{_columns}})
LEFT JOIN (
    SELECT table_name, column_name, value, count(*) AS holders FROM ({{_cells}}) GROUP BY ALL
) USING (table_name, column_name)
GROUP BY ALL
