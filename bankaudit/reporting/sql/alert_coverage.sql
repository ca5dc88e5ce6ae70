WITH payments AS (
    SELECT *,
           EXISTS (FROM fraud_alert WHERE transaction_id = p.transaction_id AND status = 'Resolved') AS fraud,
           EXISTS (FROM fraud_alert WHERE transaction_id = p.transaction_id AND status = 'False') AS false_alarm
    FROM ({{_payments}}) p
),
judged AS (
    SELECT 'high_value' AS rule_name, high_value_finding AS hit, fraud, false_alarm FROM payments
    UNION ALL SELECT 'untrusted_device', device_finding, fraud, false_alarm FROM payments
    UNION ALL SELECT 'either', high_value_finding OR device_finding, fraud, false_alarm FROM payments
)
SELECT rule_name, count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND fraud) AS confirmed,
       count(*) FILTER (hit AND false_alarm AND NOT fraud) AS dismissed,
       count(*) FILTER (NOT hit AND fraud) AS missed,
       confirmed / nullif(confirmed + dismissed, 0) AS rule_precision,
       confirmed / nullif(confirmed + missed, 0) AS rule_recall
FROM (VALUES ('high_value'), ('untrusted_device'), ('either')) rules(rule_name) LEFT JOIN judged USING (rule_name)
GROUP BY rule_name
