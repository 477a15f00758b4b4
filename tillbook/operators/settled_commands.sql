-- The rows of priced, run one after another against their session's balance.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS step FROM priced
), balances(session_id, step, carried, balance_before, balance_after) AS (
    SELECT DISTINCT session_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM numbered
    UNION ALL
    SELECT command.session_id, command.step, balance_after, balance_after * growth AS funds,
        CASE WHEN reason IS NOT NULL THEN funds
            WHEN op = 'register' THEN 0
            WHEN op = 'deposit' THEN funds + amount_php
            WHEN op = 'withdraw' AND amount_php <= funds THEN funds - amount_php
            ELSE funds END
    FROM balances JOIN numbered AS command
        ON command.session_id = balances.session_id AND command.step = balances.step + 1
), judged AS (
    SELECT * EXCLUDE (reason),
        CASE WHEN op = 'show_interest' AND coalesce(reason, 'BAD_DAYS') = 'BAD_DAYS' AND NOT isfinite(balance_before)
                THEN 'BAD_BALANCE'
            WHEN op = 'withdraw' AND reason IS NULL AND (isnan(balance_before) OR amount_php > balance_before)
                THEN 'INSUFFICIENT_FUNDS'
            ELSE reason END AS reason
    FROM numbered JOIN balances USING (session_id, step)
)
SELECT *,
    CASE WHEN reason IS NOT NULL THEN 'rejected'
        WHEN op = 'record_rate' AND code = 'PHP' THEN 'noop'
        WHEN op IN ('exchange', 'show_interest') THEN 'read'
        ELSE 'applied' END AS status
FROM judged
