WITH booked AS {full_ledger}, priced AS (
    SELECT session_id, seq, op, booked.code, growth, amount * if(booked.code = 'PHP', 1, rate) AS amount_php,
        if(holder_name IS NULL AND amount * if(booked.code = 'PHP', 1, rate) IS NULL, 'REFUSED', NULL) AS reason
    FROM booked ASOF LEFT JOIN {rate_history} AS bank
        ON bank.code = booked.code AND coalesce(entered_at, received_at) >= valid_from
)
SELECT session_id, arg_max(booked.balance_after, seq) AS booked_php,
    arg_max(repriced.balance_after, seq) AS repriced_php,
    count(*) FILTER (booked.op IN ('deposit', 'withdraw') AND booked.reason IS NULL AND repriced.reason IS NOT NULL)
        AS n_newly_rejected,
    count(*) FILTER (booked.op IN ('deposit', 'withdraw') AND booked.reason IS NOT NULL AND repriced.reason IS NULL)
        AS n_newly_applied
FROM booked JOIN {settled_commands} AS repriced USING (session_id, seq)
GROUP BY session_id
