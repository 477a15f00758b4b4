SELECT entry_date, op,
    (row_number() OVER (PARTITION BY entry_date, op ORDER BY amount_php DESC, session_id, seq))::INT AS place,
    session_id, seq, code, amount, amount_php
FROM {full_ledger} WHERE status = 'applied' AND amount_php IS NOT NULL AND entry_date IS NOT NULL
QUALIFY place <= 10
