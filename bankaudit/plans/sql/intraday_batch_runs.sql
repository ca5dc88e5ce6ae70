WITH runs(run_number, batch_name, since, until) AS (
    VALUES (1, 'history', TIMESTAMP '-infinity', TIMESTAMP '2024-01-29'),
           (2, 'morning', TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-30 12:00:00'),
           (3, 'evening', TIMESTAMP '2024-01-30 12:00:00', TIMESTAMP 'infinity'),
           (4, 'morning', TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-30 12:00:00'),
           (5, 'backfill', TIMESTAMP '2024-01-29', TIMESTAMP '2024-01-30')
),
verdicts AS (
    (WITH periods AS (FROM runs WHERE run_number <= 1) SELECT 1 AS run_number, * FROM ({{_verdicts_in_periods}}))
    UNION ALL
    (WITH periods AS (FROM runs WHERE run_number <= 2) SELECT 2, * FROM ({{_verdicts_in_periods}}))
    UNION ALL
    (WITH periods AS (FROM runs WHERE run_number <= 3) SELECT unnest([3, 4]), * FROM ({{_verdicts_in_periods}}))
    UNION ALL
    (WITH periods AS (FROM runs) SELECT 5, * FROM ({{_verdicts_in_periods}}))
)
SELECT run_number, table_name, batch_name,
       stored_rows - lag(stored_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_number) AS appended_rows,
       stored_rows, failed_checks, violations,
       sum(failed_checks) OVER (PARTITION BY run_number) = 0 AS gate_open
FROM verdicts JOIN runs USING (run_number)
