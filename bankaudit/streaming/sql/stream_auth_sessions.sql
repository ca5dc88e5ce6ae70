WITH attempts AS (
    SELECT *, auth_date - lag(auth_date) OVER (PARTITION BY customer_id ORDER BY auth_date) AS pause
    FROM (SELECT DISTINCT * FROM authentication_log WHERE customer_id IS NOT NULL AND auth_date IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTES) OVER (PARTITION BY customer_id ORDER BY auth_date) AS visit
    FROM attempts
)
SELECT customer_id, min(auth_date) AS started_at, max(auth_date) AS ended_at, count(*) AS attempts,
       count(*) FILTER (status = 'Failed') AS failures,
       count(*) FILTER (status = 'Success' AND auth_type IN ('OTP', 'Biometric')) > 0 AS strong_success
FROM numbered GROUP BY customer_id, visit
