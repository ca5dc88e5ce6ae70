WITH states AS (
    SELECT device_id, changed_at, status,
           CASE WHEN is_delete THEN 'absent' WHEN status IS NULL THEN 'null' ELSE '=' || status END AS state
    FROM (FROM device UNION ALL BY NAME FROM device_change)
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST))::INTEGER AS version_number,
       status, changed_at AS valid_from, valid_to
FROM periods WHERE state <> 'absent'
