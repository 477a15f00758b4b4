WITH accepted AS (
    WITH figures AS (
        SELECT *, CASE op WHEN 'exchange' THEN converted WHEN 'record_rate' THEN amount ELSE balance_after END AS figure
        FROM {full_ledger} WHERE reason IS NULL
    )
    FROM {money_texts}
), cells AS (
    WITH figures AS (SELECT *, unnest([1, 2]) AS cell, unnest([interest, balance]) AS figure FROM {interest_on_balance})
    FROM {money_texts}
)
SELECT session_id, seq, 1::BIGINT AS line_no,
    CASE WHEN op = 'register' THEN 'Registered: ' || holder_name
        WHEN op IN ('deposit', 'withdraw') THEN 'Updated Balance: ' || shown || ' PHP'
        WHEN status = 'noop' THEN 'PHP is fixed at 1.00.'
        WHEN op = 'record_rate' THEN 'Saved: 1 ' || code || ' = ' || shown || ' PHP'
        WHEN op = 'exchange' THEN 'Exchange Amount: ' || shown
        ELSE 'Total Number of Days: ' || n_days || ' days' END AS line_text
FROM accepted
UNION ALL
SELECT session_id, seq, 2, 'Day | Interest | Balance |' FROM accepted WHERE op = 'show_interest'
UNION ALL
SELECT session_id, seq, day + 2, day || ' | ' || string_agg(shown, ' | ' ORDER BY cell) || ' |'
FROM cells GROUP BY session_id, seq, day
