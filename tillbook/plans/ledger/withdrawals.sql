SELECT session_id, seq, code, amount, amount_php, status = 'applied' AS accepted, balance_before, balance_after,
    if(accepted, 0, amount_php - balance_before) AS shortfall_php
FROM {full_ledger} WHERE op = 'withdraw' AND amount_php IS NOT NULL
