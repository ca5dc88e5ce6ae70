WITH payments AS ({{_payments}})
SELECT * FROM (
    SELECT p.transaction_id, 'card' AS link_type, card_id AS linked_id,
           p.account_id AS expected_owner, c.account_id AS found_owner
    FROM payments p JOIN bank_card c USING (card_id)
    UNION
    SELECT p.transaction_id, 'device', device_id, p.customer_id, d.customer_id
    FROM payments p JOIN device d USING (device_id)
    UNION
    SELECT p.transaction_id, 'auth_log', auth_log_id, p.customer_id, l.customer_id
    FROM payments p JOIN authentication_log l USING (auth_log_id)
)
WHERE expected_owner <> found_owner
