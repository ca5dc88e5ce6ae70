WITH payments AS (
    SELECT DISTINCT transaction_id, transaction_type, transaction_date >= TIMESTAMP '2024-01-24' AS recent,
           len(list_filter([1, 5, 10, 20, 50, 100, 200], lambda cut: amount > cut * 100000)) AS band
    FROM payment_transaction WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
),
shares AS (
    SELECT transaction_type,
           count(*) FILTER (NOT recent) AS baseline_payments, count(*) FILTER (recent) AS recent_payments,
           (count(*) FILTER (NOT recent AND band = each_band) + 1) / (baseline_payments + 8) AS baseline_share,
           (count(*) FILTER (recent AND band = each_band) + 1) / (recent_payments + 8) AS recent_share
    FROM (SELECT *, unnest(range(8)) AS each_band FROM payments)
    GROUP BY transaction_type, each_band
)
SELECT transaction_type, baseline_payments, recent_payments,
       sum((recent_share - baseline_share) * ln(recent_share / baseline_share)) AS stability_index
FROM shares WHERE baseline_payments > 0 AND recent_payments > 0 GROUP BY ALL
