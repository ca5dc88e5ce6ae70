SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY flagged_amount DESC, merchant_id))::INTEGER AS exposure_rank,
       merchant_id, merchant_name, risk_score, flagged_payments, flagged_amount
FROM merchant JOIN (
    SELECT merchant_id, count(*) AS flagged_payments, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS flagged_amount
    FROM ({{_payments}}) WHERE high_value_finding OR device_finding GROUP BY ALL
) USING (merchant_id)
QUALIFY exposure_rank <= 10
