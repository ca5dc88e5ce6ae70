WITH payments AS (
    SELECT p.*, p.loaded_at < payment_date + INTERVAL 1 DAY AS seen,
           seen AND strong AND l.loaded_at < payment_date + INTERVAL 1 DAY AS seen_strong
    FROM ({{_payments}}) p LEFT JOIN (SELECT DISTINCT * FROM authentication_log) l USING (auth_log_id)
    WHERE registered AND payment_date IS NOT NULL
),
days AS (
    SELECT customer_id, payment_date,
           coalesce(sum(amount) FILTER (seen), 0)::DECIMAL(25, 2) AS seen_amount,
           coalesce(sum(amount), 0)::DECIMAL(25, 2) AS full_amount,
           count(*) FILTER (NOT seen) AS late_payments,
           seen_amount > 20000000 AND NOT bool_or(seen_strong) AS seen_breach,
           full_amount > 20000000 AND NOT bool_or(strong) AS full_breach
    FROM payments GROUP BY customer_id, payment_date
)
SELECT customer_id, payment_date, if(full_breach, 'missed', 'false_alarm') AS outcome,
       seen_amount, full_amount, late_payments
FROM days WHERE seen_breach <> full_breach
