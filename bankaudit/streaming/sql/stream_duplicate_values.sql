SELECT column_name, duplicate_value, count(*) AS occurrences,
       list(customer_id ORDER BY loaded_at, customer_id)[1] AS first_customer_id,
       list(loaded_at ORDER BY loaded_at)[2] AS duplicate_since
FROM bank_customer UNPIVOT (duplicate_value FOR column_name IN (email, cccd_passport))
GROUP BY ALL HAVING count(*) > 1
