-- The valid message with the highest id for each payment.
SELECT *, count(*) OVER payment AS valid_messages
FROM ({{_messages}})
WHERE rejected_for IS NULL
WINDOW payment AS (PARTITION BY transaction_id)
QUALIFY intake_id = max(intake_id) OVER payment
