WITH sessions AS (
    SELECT session_id, arg_max(holder_name, seq) AS holder_name, arg_max(balance_after, seq) AS balance
    FROM {full_ledger} GROUP BY session_id
)
SELECT holder_name, count(*) AS n_sessions, count(*) FILTER (NOT isfinite(balance)) AS n_overflowed,
    sum(if(isfinite(balance), balance, 0)) AS total_php,
    first(session_id ORDER BY balance DESC, session_id) FILTER (isfinite(balance)) AS main_session_id
FROM sessions WHERE holder_name IS NOT NULL GROUP BY holder_name
