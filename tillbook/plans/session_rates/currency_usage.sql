SELECT listed.code, idx, label, listed.code = 'PHP' AS is_base,
    count(*) FILTER (op = 'deposit') AS n_deposits, count(*) FILTER (op = 'withdraw') AS n_withdrawals,
    count(*) FILTER (op = 'record_rate') AS n_rate_entries,
    count(*) FILTER (op = 'exchange' AND used.code = listed.code) AS n_exchanges_from,
    count(*) FILTER (code2 = listed.code) AS n_exchanges_to, count(DISTINCT session_id) AS n_sessions
FROM {currencies} AS listed LEFT JOIN {validate_commands} AS used ON listed.code IN (used.code, code2)
GROUP BY ALL
