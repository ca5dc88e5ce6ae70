WITH findings AS (
    (WITH night(as_of, until) AS (SELECT TIMESTAMP '2024-01-29', TIMESTAMP '2024-01-29')
     SELECT 1 AS run_number, * FROM ({{_findings_of_night}}))
    UNION ALL
    (WITH night(as_of, until) AS (SELECT TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-30')
     SELECT 2, * FROM ({{_findings_of_night}}))
    UNION ALL
    (WITH night(as_of, until) AS (SELECT TIMESTAMP '2024-01-31', TIMESTAMP 'infinity')
     SELECT 3, * FROM ({{_findings_of_night}}))
),
earlier AS (SELECT run_number + 1 AS run_number, check_order, subject_id FROM findings WHERE run_number < 3)
SELECT run_number, check_order, subject_id,
       CASE WHEN findings.subject_id IS NULL THEN 'cleared'
            WHEN earlier.subject_id IS NULL THEN 'new'
            ELSE 'standing' END AS state,
       amount
FROM findings FULL JOIN earlier USING (run_number, check_order, subject_id)
