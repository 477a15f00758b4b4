WITH followed AS (
    SELECT op, reason, lead(op) OVER session AS next_op, lead(status) OVER session AS next_status
    FROM {full_ledger} WINDOW session AS (PARTITION BY session_id ORDER BY seq)
)
SELECT op, split_part(reason, ':', 1) AS reason, count(*) AS n_rejected,
    count(*) FILTER (next_op = op AND next_status != 'rejected') AS n_fixed,
    count(*) FILTER (next_op = op AND next_status = 'rejected') AS n_failed_again,
    count(next_status) FILTER (next_op IS DISTINCT FROM op) AS n_moved_on,
    count(*) FILTER (next_status IS NULL) AS n_left
FROM followed WHERE reason != 'INVALID_OP' GROUP BY 1, 2
