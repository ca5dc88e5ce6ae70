-- Each table's rows and quality verdicts, over the rows that arrived in one of `periods`.
WITH {{_tables_in_periods}},
sizes AS (SELECT table_name, count(*) AS n FROM ({{_rows}}) GROUP BY table_name)
SELECT table_name, coalesce(n, 0) AS stored_rows,
       count(*) FILTER (status = 'FAIL') AS failed_checks, sum(violations)::BIGINT AS violations
FROM ({{quality_report}}) LEFT JOIN sizes USING (table_name)
GROUP BY table_name, n
