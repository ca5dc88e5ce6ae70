SELECT grouping(payment_date, transaction_type, category)::INTEGER AS rolled_up,
       payment_date, transaction_type, category,
       count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (high_value_finding) AS high_value_findings,
       count(*) FILTER (device_finding) AS device_findings
FROM ({{_payments}})
GROUP BY CUBE (payment_date, transaction_type, category) HAVING count(*) > 0
