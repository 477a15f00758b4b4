SELECT session_id, coalesce(arg_max(holder_name, seq), '(not registered)') AS holder_name,
    arg_max(balance_after, seq) AS balance_php, max(seq) AS last_seq,
    count(*) FILTER (reason = 'INSUFFICIENT_FUNDS') AS n_refused
FROM {full_ledger} GROUP BY session_id
