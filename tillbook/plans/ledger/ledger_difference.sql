WITH earlier AS (FROM commands WHERE received_at < (SELECT date_trunc('day', max(received_at)) FROM commands)),
old_ledger AS (WITH commands AS (FROM earlier) FROM {ledger_replay}),
new_ledger AS {ledger_replay},
differing AS (
    SELECT 'old' AS side, * FROM (FROM old_ledger EXCEPT FROM new_ledger)
    UNION ALL
    SELECT 'new', * FROM (FROM new_ledger EXCEPT FROM old_ledger)
)
SELECT side, session_id, seq,
    IF(count(*) OVER (PARTITION BY session_id, seq) = 2, 'changed', IF(side = 'new', 'added', 'removed')) AS change,
    op, status, reason, amount_php, balance_before, balance_after
FROM differing
