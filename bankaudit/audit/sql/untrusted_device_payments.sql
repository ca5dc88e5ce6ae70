SELECT transaction_id, device_id, device_status FROM ({{_payments}}) WHERE device_finding
