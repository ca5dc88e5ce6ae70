WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT customer_id, merchant_id, count(*) AS weight,
           EXISTS (FROM fraud_alert WHERE customer_id = p.customer_id AND status = 'Resolved')::DOUBLE AS prior
    FROM ({{_payments}}) p SEMI JOIN merchant USING (merchant_id)
    WHERE registered GROUP BY customer_id, merchant_id
),
edges AS MATERIALIZED (FROM (
    SELECT 'customer' AS node_type, customer_id AS node_id, merchant_id AS neighbour_id, weight, prior FROM pairs
    UNION ALL SELECT 'merchant', merchant_id, customer_id, weight, 0 FROM pairs
)),
scores(iteration, node_type, node_id, risk) AS (
    SELECT DISTINCT 0, node_type, node_id, prior FROM edges
    UNION ALL
    SELECT iteration + 1, e.node_type, e.node_id, 0.15 * prior + 0.85 * sum(weight * risk) / sum(weight)
    FROM scores s JOIN edges e ON e.neighbour_id = s.node_id AND e.node_type <> s.node_type
    WHERE iteration < 10 GROUP BY iteration, e.node_type, e.node_id, prior
)
SELECT node_type, node_id, risk FROM scores WHERE iteration = 10
