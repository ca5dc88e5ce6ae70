WITH settings AS (
    SELECT rule_name, (unnest([5, 10, 20, 50, 100]) * 1000000)::DECIMAL(15, 2) AS limit_amount
    FROM (VALUES ('high_value'), ('daily_limit')) rules(rule_name)
),
candidates AS (
    SELECT 'high_value' AS rule_name, amount FROM ({{_payments}}) WHERE NOT strong
    UNION ALL SELECT 'daily_limit', total_amount FROM ({{_weak_recent_spending}})
)
SELECT s.*, count(amount) AS findings, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS flagged_amount
FROM settings s LEFT JOIN candidates c ON c.rule_name = s.rule_name AND c.amount > s.limit_amount
GROUP BY ALL
