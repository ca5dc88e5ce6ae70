SELECT customer_id, cccd_passport
FROM bank_customer
WHERE regexp_full_match(cccd_passport, '\p{Nd}{12}\n?') IS NOT TRUE
