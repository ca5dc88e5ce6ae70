WITH declared AS ({{_columns}}),
checks AS (
    SELECT table_name, column_name, 'Allowed Values' AS check_name FROM ({{_domains}})
    UNION ALL SELECT table_name, column_name, 'Range' FROM declared WHERE column_name = 'risk_score'
    UNION ALL SELECT table_name, column_name, 'Primary Key' FROM declared WHERE ordinal = 1
    UNION ALL SELECT table_name, column_name, 'Width' FROM declared
    WHERE data_type = 'string' AND column_name NOT IN ('address', 'location')
),
offences AS (
    SELECT table_name, column_name, 'Allowed Values' AS check_name, copies FROM ({{domain_violations}})
    UNION ALL SELECT table_name, 'risk_score', 'Range', copies FROM ({{range_violations}})
    UNION ALL SELECT table_name, column_name, 'Primary Key', 1
    FROM ({{primary_key_violations}}) JOIN declared USING (table_name) WHERE ordinal = 1
    UNION ALL SELECT table_name, column_name, 'Width', 1 FROM ({{_cells}}) WHERE length(value) > 255
)
SELECT checks.*, if(sum(copies) > 0, 'FAIL', 'PASS') AS status, coalesce(sum(copies), 0)::BIGINT AS violations
FROM checks LEFT JOIN offences USING (table_name, column_name, check_name)
GROUP BY ALL
