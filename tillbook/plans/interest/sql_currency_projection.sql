WITH card AS (SELECT map(list(code), list(card_rate)) AS rates FROM {card_rates}),
days AS (SELECT *, IF(isfinite(balance) AND balance > 0, balance, NULL) AS amount FROM {interest_schedule})
SELECT account_key, day, NULL::VARCHAR AS reason, interest AS interest_php, balance AS balance_php,
    amount * (1 / rates['USD']) AS balance_usd, amount * (1 / rates['JPY']) AS balance_jpy,
    amount * (1 / rates['GBP']) AS balance_gbp, amount * (1 / rates['EUR']) AS balance_eur,
    amount * (1 / rates['CNY']) AS balance_cny
FROM days, card
UNION ALL BY NAME
SELECT account_key, 0 AS day, reason FROM {validate_accounts} WHERE reason IS NOT NULL
