SELECT session_id, seq, generation, holder_name, balance_before AS cleared_php,
    lead(seq) OVER (PARTITION BY session_id ORDER BY seq) AS next_seq
FROM {full_ledger} WHERE op = 'register' AND status = 'applied'
