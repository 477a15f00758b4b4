SELECT session_id, coalesce(arg_max(holder_name, seq), '(not registered)') AS holder_name,
    arg_max(balance_after, seq) AS balance_php, max(seq) AS last_seq,
    count(*) FILTER (status = 'applied') AS n_applied, count(*) FILTER (status = 'rejected') AS n_rejected
FROM {full_ledger} GROUP BY session_id
