SELECT * EXCLUDE details,
       violations - lag(violations) OVER (PARTITION BY check_order ORDER BY run_number) AS violation_change
FROM (
    (WITH cutoff AS (SELECT TIMESTAMP '2024-01-29') SELECT 1 AS run_number, * FROM ({{_report_until_cutoff}}))
    UNION ALL
    (WITH cutoff AS (SELECT TIMESTAMP '2024-01-30') SELECT 2, * FROM ({{_report_until_cutoff}}))
    UNION ALL
    (SELECT 3, * FROM ({{quality_report}}))
)
