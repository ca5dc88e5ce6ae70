WITH kept AS (
    SELECT *, coalesce(transaction_date - lag(transaction_date) OVER (
        PARTITION BY customer_id ORDER BY transaction_date, transaction_id
    ) > INTERVAL 60 MINUTES, true) AS opens
    FROM ({{_payments}})
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND NOT strong AND amount BETWEEN 8000000 AND 10000000
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS burst
    FROM kept
)
SELECT min(transaction_id) FILTER (opens) AS first_transaction_id, customer_id,
       min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
       count(*) AS payments, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 2
