SELECT check_order, check_name, if(n > 0, 'FAIL', 'PASS') AS status, n || wording AS details, n AS violations
FROM (
    SELECT 1 AS check_order, 'High-Value Transaction Auth' AS check_name,
           ' transactions >10M VND without strong auth' AS wording, count(*) AS n
    FROM ({{high_value_weak_auth}})
    UNION ALL
    SELECT 2, 'Unverified Device Usage', ' transactions from unverified devices', count(*)
    FROM ({{untrusted_device_payments}})
    UNION ALL
    SELECT 3, 'Daily Transaction Limit Auth', ' customers with >20M VND/day without strong auth', count(*)
    FROM ({{daily_limit_breaches}})
)
