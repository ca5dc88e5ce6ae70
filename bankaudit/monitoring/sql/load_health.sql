WITH deliveries AS ({{_deliveries}}),
calendar AS (
    SELECT table_name, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)) AS load_hour
    FROM (VALUES ('authentication_log'), ('payment_transaction'), ('fraud_alert')) logs(table_name)
    UNION SELECT table_name, load_hour FROM deliveries
),
hours AS (
    SELECT table_name, load_hour, count(id) AS delivered_rows, count(DISTINCT id) AS distinct_rows,
           count(DISTINCT id) FILTER (delay > 86400000000) AS late_rows, max(delay) // 1000000 AS max_delay_seconds
    FROM calendar LEFT JOIN deliveries USING (table_name, load_hour) GROUP BY ALL
)
SELECT *, distinct_rows < (
    SELECT coalesce(sum(distinct_rows), 0) / 7 / 2 FROM hours
    WHERE table_name = h.table_name AND hour(load_hour) = hour(h.load_hour)
      AND load_hour BETWEEN h.load_hour - INTERVAL 7 DAYS AND h.load_hour - INTERVAL 1 DAY
) AS low_volume
FROM hours h
