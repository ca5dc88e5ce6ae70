-- Each registered customer with each registered device that they own or have paid from.
SELECT * FROM (
    SELECT customer_id, device_id FROM device
    UNION SELECT customer_id, device_id FROM payment_transaction JOIN bank_account USING (account_id)
)
SEMI JOIN bank_customer USING (customer_id) SEMI JOIN device USING (device_id)
