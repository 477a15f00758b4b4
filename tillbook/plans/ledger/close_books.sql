WITH sessions AS (
    SELECT session_id, count(*) AS ledger, count(reason) AS rejects, 1 AS balances, 6 AS rates,
        count(*) FILTER (op = 'exchange') AS exchanges,
        coalesce(sum(n_days) FILTER (status = 'read'), 0) AS interest,
        coalesce(sum(coalesce(n_days + 2, 1)) FILTER (reason IS NULL), 0) AS statements
    FROM {full_ledger} GROUP BY session_id
)
SELECT output_name, sum(n)::BIGINT AS n_rows, count(*) FILTER (n > 0) AS n_sessions
FROM (
    UNPIVOT (FROM sessions UNION ALL SELECT NULL, 0, 0, 0, 0, 0, 0, 0)
    ON COLUMNS(* EXCLUDE (session_id)) INTO NAME output_name VALUE n
)
GROUP BY output_name
