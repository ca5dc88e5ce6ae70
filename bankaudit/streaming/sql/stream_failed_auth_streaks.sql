WITH attempts AS (
    SELECT *, first_value(if(status = 'Success', auth_log_id, NULL) IGNORE NULLS) OVER (
        PARTITION BY customer_id ORDER BY auth_date, auth_log_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS success_auth_log_id
    FROM (SELECT DISTINCT * FROM authentication_log WHERE customer_id IS NOT NULL AND auth_date IS NOT NULL)
)
SELECT first(auth_log_id ORDER BY auth_date, auth_log_id) AS first_auth_log_id, customer_id,
       min(auth_date) AS started_at, max(auth_date) AS ended_at, count(*) AS failures, success_auth_log_id
FROM attempts WHERE status = 'Failed'
GROUP BY ALL HAVING count(*) >= 3
