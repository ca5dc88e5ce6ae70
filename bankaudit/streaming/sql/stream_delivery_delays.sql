SELECT table_name, load_hour, count(*) AS deliveries, count(*) FILTER (delay > 86400000000) AS late_deliveries,
       max(delay) // 1000000 AS max_delay_seconds
FROM ({{_deliveries}}) GROUP BY ALL
