WITH names AS (SELECT account_key, nullif(trim(holder_name, E' \t\r\n'), '') AS holder_name FROM accounts)
SELECT account_key, coalesce(balance_reason, terms.reason, rate_reason) AS reason, holder_name,
    CASE WHEN holder_name IS NULL THEN 'BLANK_NAME' END AS name_reason
FROM names JOIN {validate_balances} USING (account_key) JOIN {validate_days} AS terms USING (account_key)
