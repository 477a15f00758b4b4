-- The accounts that pass their checks.
SELECT accounts.* FROM accounts JOIN {validate_accounts} USING (account_key) WHERE reason IS NULL
