WITH rejected AS (FROM {full_ledger} WHERE reason IS NOT NULL),
choices AS (SELECT unnest([currency_raw, currency2_raw]) AS choice FROM rejected),
refused AS (SELECT choice, shown FROM {typed_selections} WHERE code IS NULL)
SELECT session_id, seq, reason,
    if(reason = 'INVALID_OP', 'Invalid choice.', 'Error: ' || CASE reason
        WHEN 'BLANK_SELECTION' THEN 'Currency selection cannot be blank.'
        WHEN 'INVALID_CURRENCY' THEN 'Invalid currency code: ' || coalesce(source.shown, target.shown)
            || '. Allowed: PHP, USD, JPY, GBP, EUR, CNY.'
        WHEN 'EOF' THEN 'No input received (EOF).'
        WHEN 'NOT_A_NUMBER' THEN 'Please enter a valid number.'
        WHEN 'NOT_AN_INTEGER' THEN 'Please enter a valid integer.'
        WHEN 'BAD_AMOUNT' THEN 'Amount must be a positive number (numeric, finite, > 0).'
        WHEN 'BAD_RATE' THEN 'Rate must be a positive number (numeric, finite, > 0).'
        WHEN 'INSUFFICIENT_FUNDS' THEN 'Insufficient funds.'
        WHEN 'BLANK_NAME' THEN 'Account name cannot be blank.'
        WHEN 'BAD_DAYS' THEN 'Days must be an integer >= 1.'
        WHEN 'BAD_BALANCE' THEN 'Starting balance must be a non-negative number.'
        ELSE 'Please record the rate for ' || reason[12:] || ' first.' END) AS message
FROM rejected
LEFT JOIN refused AS source ON source.choice = currency_raw
LEFT JOIN refused AS target ON target.choice = currency2_raw
