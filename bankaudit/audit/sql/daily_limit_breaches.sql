SELECT customer_id, first_name, last_name, total_amount
FROM ({{_weak_recent_spending}}) JOIN bank_customer USING (customer_id)
WHERE total_amount > 20000000
