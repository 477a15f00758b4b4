SELECT account_key,
    if(coalesce(balance_reason, rate_reason) IS NULL, balance_php * (annual_rate / 365), NULL) AS interest,
    coalesce(balance_reason, rate_reason) AS reason
FROM accounts JOIN {validate_balances} USING (account_key)
