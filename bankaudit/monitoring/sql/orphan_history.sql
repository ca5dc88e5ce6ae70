SELECT table_name, column_name, loaded_at::DATE AS batch_date, count(*) AS child_rows,
       count(*) FILTER (wait <= 0) AS on_time, count(*) FILTER (wait > 0) AS healed,
       count(*) FILTER (wait IS NULL) AS orphaned, (max(wait) FILTER (wait > 0))::INTEGER AS max_wait_days
FROM (SELECT DISTINCT *, parent_loaded_at::DATE - loaded_at::DATE AS wait FROM ({{_links}}))
GROUP BY ALL
