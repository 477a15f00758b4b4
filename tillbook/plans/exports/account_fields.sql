-- The five fields of each account's exported line, before padding.
SELECT account_key, account_key::VARCHAR AS key_text, balance_text, rate_text,
    regexp_replace(coalesce(checked.holder_name, '(not registered)'), '[\r\n]', ' ', 'g') AS name_text,
    coalesce(term_days::VARCHAR, 'NA') AS term_text
FROM accounts JOIN {money_columns} USING (account_key) JOIN {validate_accounts} AS checked USING (account_key)
