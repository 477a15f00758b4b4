WITH applied AS (FROM {full_ledger} WHERE status = 'applied'), uses AS (
    SELECT session_id, rate_seq AS seq, count(*) AS n, sum(amount_php) FILTER (isfinite(amount_php)) AS moved
    FROM applied WHERE op IN ('deposit', 'withdraw') GROUP BY ALL
), compared AS MATERIALIZED (
    SELECT session_id, seq, writes.code, amount AS rate, bank.rate AS bank_rate, amount / bank.rate AS ratio
    FROM (FROM applied WHERE op = 'record_rate') AS writes
    ASOF LEFT JOIN {rate_history} AS bank ON bank.code = writes.code AND coalesce(entered_at, received_at) >= valid_from
)
SELECT compared.*, coalesce(n, 0) AS n_uses, coalesce(moved, 0) AS moved_php
FROM compared LEFT JOIN uses USING (session_id, seq) WHERE ratio > 1.05 OR ratio < 0.95
