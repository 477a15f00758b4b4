SELECT session_id, date_trunc('month', balance_date)::DATE AS month_start, count(*)::INT AS n_days,
    avg(balance_php / 32) * 32 AS average_balance_php, min(balance_php) AS lowest_balance_php,
    sum(balance_php * (0.05::DOUBLE / 365)) AS interest_php
FROM {end_of_day_balances} WHERE isfinite(balance_php) GROUP BY ALL
