WITH priced AS (
    SELECT * REPLACE (pow(1 + 0.05::DOUBLE / 365, greatest(0, entry_date - max(entry_date) OVER earlier)) AS growth)
    FROM {priced_commands}
    WINDOW earlier AS (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, arg_max(balance_after, seq) AS balance_php,
    sum(if(isfinite(carried), balance_before - carried, 0)) AS interest_php,
    count(*) FILTER (reason = 'INSUFFICIENT_FUNDS') AS n_refused
FROM {settled_commands} GROUP BY session_id
