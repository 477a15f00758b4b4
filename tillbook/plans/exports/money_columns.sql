WITH figures AS (SELECT *, balance_php AS figure FROM accounts)
SELECT account_key, shown AS balance_text,
    if(isfinite(annual_rate * 100), printf('%.0f', annual_rate * 100), 'NA') || '%' AS rate_text
FROM {money_texts}
