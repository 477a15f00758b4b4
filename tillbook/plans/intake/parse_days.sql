WITH typed AS (
    SELECT DISTINCT session_id, seq, coalesce(days_raw, '') AS text, trim(text, E' \t\r\n') AS bare,
        try_cast(bare AS INT) AS value
    FROM commands WHERE op = 'show_interest'
)
SELECT session_id, seq,
    CASE WHEN value::VARCHAR = bare AND value >= -2147483647 THEN value END AS n_days,
    CASE WHEN text = '' THEN 'EOF' WHEN n_days IS NULL THEN 'NOT_AN_INTEGER'
        WHEN n_days < 1 THEN 'BAD_DAYS' END AS reason
FROM typed
