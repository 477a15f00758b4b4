-- Each script's final account and how it ended.
WITH turns AS {console_turns}, ledger AS (
    WITH commands AS (
        SELECT script_id AS session_id, * EXCLUDE (script_id, end_reason, lines_left), NULL::TIMESTAMP AS entered_at
        FROM turns WHERE op IS NOT NULL
    )
    SELECT session_id AS script_id, * FROM {full_ledger}
)
SELECT script_id, count(status) AS n_commands, count(reason) AS n_rejected,
    coalesce(arg_max(holder_name, seq), '(not registered)') AS holder_name,
    coalesce(arg_max(balance_after, seq), 0) AS balance_php, max(end_reason) AS end_reason,
    min(lines_left) AS lines_unread, count(*) FILTER (status = 'applied') AS n_applied
FROM turns LEFT JOIN ledger USING (script_id, seq) GROUP BY script_id
