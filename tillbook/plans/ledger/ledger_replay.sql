SELECT session_id, seq, op, status, reason, amount_php, balance_before, balance_after FROM {full_ledger}
