WITH ledger AS {full_ledger}, calendar AS (
    SELECT session_id, first_date + unnest(range(last_date - first_date + 1))::INT AS balance_date
    FROM (SELECT session_id, min(entry_date) AS first_date FROM ledger GROUP BY session_id),
        (SELECT make_timestamp(epoch_us(max(received_at)))::DATE AS last_date FROM ledger)
)
SELECT session_id, balance_date, max(seq) AS seq, arg_max(balance_after, seq) AS balance_php,
    count(*) FILTER (entry_date = balance_date) AS n_commands
FROM calendar JOIN ledger USING (session_id)
WHERE entry_date <= balance_date
GROUP BY session_id, balance_date
