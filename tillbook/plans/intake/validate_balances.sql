SELECT account_key,
    if(isfinite(balance_php) AND balance_php >= 0, NULL, 'BAD_BALANCE') AS balance_reason,
    if(annual_rate > 0 AND annual_rate < 1, NULL, 'BAD_ANNUAL_RATE') AS rate_reason
FROM accounts
