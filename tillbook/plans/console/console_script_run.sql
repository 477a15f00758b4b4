SELECT * EXCLUDE (n_applied) FROM {script_accounts}
