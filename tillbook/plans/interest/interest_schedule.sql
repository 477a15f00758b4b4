WITH days AS (SELECT *, unnest(generate_series(1, term_days))::INT AS day FROM {valid_accounts}),
balances AS (SELECT *, balance_php * pow(1 + annual_rate / 365, day) AS balance FROM days)
SELECT account_key, day,
    balance - lag(balance, 1, balance_php) OVER (PARTITION BY account_key ORDER BY day) AS interest, balance
FROM balances
