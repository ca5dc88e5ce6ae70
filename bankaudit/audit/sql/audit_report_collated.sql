WITH authentication_log AS (
    SELECT * REPLACE (
        CASE lower(strip_accents(auth_type)) WHEN 'otp' THEN 'OTP' WHEN 'biometric' THEN 'Biometric' END AS auth_type
    )
    FROM authentication_log
),
device AS (
    SELECT * REPLACE (
        CASE lower(strip_accents(status)) WHEN 'suspicious' THEN 'Suspicious' WHEN 'blocked' THEN 'Blocked' END AS status
    )
    FROM device
)
SELECT * FROM ({{audit_report}})
