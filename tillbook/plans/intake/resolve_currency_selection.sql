WITH choices AS (
    SELECT session_id, seq, 'currency_raw' AS field_name, currency_raw AS choice
    FROM commands WHERE op IN ('deposit', 'withdraw', 'exchange', 'record_rate')
    UNION
    SELECT session_id, seq, 'currency2_raw', currency2_raw FROM commands WHERE op = 'exchange'
)
SELECT session_id, seq, field_name, code, reason
FROM choices JOIN {typed_selections} AS known ON choices.choice IS NOT DISTINCT FROM known.choice
