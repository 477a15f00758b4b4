WITH texts AS (
    SELECT DISTINCT session_id, seq, op, coalesce(amount_raw, '') AS text
    FROM commands WHERE op IN ('deposit', 'withdraw', 'exchange', 'record_rate')
)
SELECT session_id, seq, number AS amount,
    CASE WHEN text = '' THEN 'EOF'
        WHEN number IS NULL THEN 'NOT_A_NUMBER'
        WHEN NOT (isfinite(number) AND number > 0) THEN if(op = 'record_rate', 'BAD_RATE', 'BAD_AMOUNT') END AS reason
FROM texts JOIN {typed_numbers} USING (text)
