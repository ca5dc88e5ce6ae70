WITH payments AS (SELECT *, count(*) OVER (PARTITION BY auth_log_id) > 1 AS reused FROM ({{_payments}}))
SELECT p.transaction_id, amount, auth_log_id,
       l.status IS DISTINCT FROM 'Success' AS not_successful,
       coalesce(l.customer_id <> p.customer_id, false) AS other_customer,
       coalesce(auth_date > transaction_date OR transaction_date - auth_date > INTERVAL 5 MINUTES, false)
           AS out_of_time,
       reused
FROM payments p JOIN (SELECT DISTINCT * FROM authentication_log) l USING (auth_log_id)
WHERE amount > 10000000 AND strong AND (not_successful OR other_customer OR out_of_time OR reused)
