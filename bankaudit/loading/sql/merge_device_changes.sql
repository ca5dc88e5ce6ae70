SELECT device_id, customer_id, device_type, device_fingerprint, ip_address, last_used, status, risk_tag, change_id
FROM (FROM device UNION ALL BY NAME FROM device_change)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND is_delete IS NOT TRUE
