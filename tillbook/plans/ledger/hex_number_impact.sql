WITH cleaned AS (
    SELECT *, translate(currency_raw, E'\t\r\n[]', '') AS source, translate(currency2_raw, E'\t\r\n[]', '') AS target
    FROM commands
), numbers AS (
    WITH texts AS (SELECT unnest([amount_raw, source, target]) AS text FROM cleaned) FROM {hexadecimal_numbers}
), retyped AS (
    SELECT cleaned.* EXCLUDE (source, target) REPLACE (
        coalesce(a.in_decimal, amount_raw) AS amount_raw,
        coalesce(s.in_decimal, currency_raw) AS currency_raw,
        coalesce(t.in_decimal, currency2_raw) AS currency2_raw)
    FROM cleaned
    LEFT JOIN numbers a ON a.text = amount_raw
    LEFT JOIN numbers s ON s.text = source
    LEFT JOIN numbers t ON t.text = target
)
SELECT session_id, seq, o.op, o.status AS old_status, o.reason AS old_reason, o.amount_php AS old_amount_php,
    n.status AS new_status, n.reason AS new_reason, n.amount_php AS new_amount_php, n.balance_after AS new_balance_after
FROM {ledger_replay} o JOIN (WITH commands AS (FROM retyped) FROM {ledger_replay}) n USING (session_id, seq)
WHERE (o.status, o.reason, o.amount_php) IS DISTINCT FROM (n.status, n.reason, n.amount_php)
