SELECT session_id, generation,
    sum(if(op = 'deposit' AND status = 'applied', amount_php, 0)) AS deposited_php,
    sum(if(op = 'withdraw' AND status = 'applied', amount_php, 0)) AS withdrawn_php,
    arg_max(balance_after, seq) AS closing_php,
    isfinite(deposited_php) AND isfinite(withdrawn_php) AND isfinite(closing_php)
        AND abs(deposited_php - withdrawn_php - closing_php) <= 1e-6 * deposited_php AS balanced
FROM {full_ledger} GROUP BY session_id, generation
