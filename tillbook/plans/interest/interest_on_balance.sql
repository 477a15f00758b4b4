WITH days AS (
    SELECT session_id, seq, balance_before, unnest(generate_series(1, n_days))::INT AS day
    FROM {full_ledger} WHERE op = 'show_interest' AND status = 'read'
), balances AS (SELECT *, balance_before * pow(1 + 0.05::DOUBLE / 365, day) AS balance FROM days)
SELECT session_id, seq, day,
    balance - lag(balance, 1, balance_before) OVER (PARTITION BY session_id, seq ORDER BY day) AS interest, balance
FROM balances
