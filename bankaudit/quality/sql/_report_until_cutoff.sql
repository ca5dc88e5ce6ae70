-- The quality report over the rows that arrived before the time in `cutoff`.
WITH periods(since, until) AS (SELECT TIMESTAMP '-infinity', * FROM cutoff),
{{_tables_in_periods}}
SELECT * FROM ({{quality_report}})
