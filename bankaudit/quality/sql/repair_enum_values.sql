SELECT table_name, column_name, bad_value AS raw_value,
       CASE WHEN strlen(bad_value) = length(bad_value)
            THEN list_filter(allowed, lambda value: lower(value) = lower(trim(bad_value, ' ')))[1]
       END AS repaired_value,
       sum(copies)::BIGINT AS row_count
FROM ({{domain_violations}}) JOIN ({{_domains}}) USING (table_name, column_name)
GROUP BY table_name, column_name, bad_value, allowed
