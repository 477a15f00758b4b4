WITH selections AS {resolve_currency_selection}, judged AS (
    SELECT session_id, seq, op, source.code, target.code AS code2, amount, holder_name, n_days,
        CASE WHEN op = 'register' THEN names.reason
            WHEN op IN ('deposit', 'withdraw') THEN coalesce(source.reason, amounts.reason)
            WHEN op = 'exchange'
                THEN coalesce(source.reason, nullif(amounts.reason, 'BAD_AMOUNT'), target.reason, amounts.reason)
            WHEN op = 'record_rate' THEN coalesce(source.reason, if(source.code = 'PHP', NULL, amounts.reason))
            WHEN op = 'show_interest' THEN day_counts.reason
            ELSE 'INVALID_OP' END AS failure
    FROM (SELECT DISTINCT session_id, seq, op FROM commands)
    LEFT JOIN (FROM selections WHERE field_name = 'currency_raw') AS source USING (session_id, seq)
    LEFT JOIN (FROM selections WHERE field_name = 'currency2_raw') AS target USING (session_id, seq)
    LEFT JOIN {parse_amounts} AS amounts USING (session_id, seq)
    LEFT JOIN {parse_days} AS day_counts USING (session_id, seq)
    LEFT JOIN {validate_names} AS names USING (session_id, seq)
)
SELECT session_id, seq, op, failure AS reason, code, code2,
    if(op = 'record_rate' AND code = 'PHP', NULL, amount) AS amount, holder_name, n_days
FROM judged WHERE failure IS NULL
UNION ALL
SELECT session_id, seq, op, failure, NULL, NULL, NULL, NULL, NULL FROM judged WHERE failure IS NOT NULL
