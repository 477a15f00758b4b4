SELECT script_id, holder_name, balance_php, n_applied, end_reason = 'end_of_input' AS is_open FROM {script_accounts}
