SELECT ['day_code', 'day', 'code', 'all'][grouping(entry_date, code) + 1] AS grain, entry_date, code,
    count(*) FILTER (op = 'deposit') AS n_deposits, sum(if(op = 'deposit', amount_php, 0)) AS deposited_php,
    count(*) FILTER (op = 'withdraw') AS n_withdrawals, sum(if(op = 'withdraw', amount_php, 0)) AS withdrawn_php,
    count(DISTINCT session_id) AS n_sessions
FROM {full_ledger} WHERE status = 'applied' AND isfinite(amount_php)
GROUP BY CUBE (entry_date, code) HAVING count(*) > 0
