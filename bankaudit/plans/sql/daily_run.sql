WITH quality AS ({{quality_report}}),
gate AS (SELECT bool_and(status = 'PASS') FROM quality)
SELECT 'quality' AS stage, check_order, table_name, column_name, check_name, status, violations FROM quality
UNION ALL
SELECT 'audit', check_order, NULL, NULL, check_name,
       if((FROM gate), status, 'SKIPPED'), if((FROM gate), violations, NULL)
FROM ({{audit_report}})
