-- A saved state is rebuilt by typing it in ahead of the session's new commands.
WITH unsound AS (
    SELECT session_id FROM {audit_state} UNION SELECT session_id FROM opening_state WHERE last_seq IS NULL
), saved AS (
    FROM opening_state ANTI JOIN unsound USING (session_id)
), due AS (
    SELECT commands.* FROM commands ANTI JOIN unsound USING (session_id) LEFT JOIN saved USING (session_id)
    WHERE last_seq IS NULL OR seq > last_seq
), typed_in AS (
    FROM due
    UNION ALL BY NAME
    SELECT session_id, unnest([last_seq - 1, last_seq]) AS seq, 'deposit' AS op, 'PHP' AS currency_raw,
        unnest(if(isinf(balance_php), ['1e308', '1e308'], [balance_php::VARCHAR, ''])) AS amount_raw
    FROM saved
    UNION ALL BY NAME
    SELECT session_id, last_seq - place AS seq, 'record_rate' AS op, rates[place].code AS currency_raw,
        rates[place].rate::VARCHAR AS amount_raw
    FROM saved, range(2, 7) AS places(place)
), ledger AS (
    WITH commands AS (FROM typed_in) SELECT *, if(op = 'record_rate', amount, NULL) AS rate FROM {full_ledger}
), closing AS (
    SELECT session_id, arg_max(holder_name, seq) AS new_name, arg_max(balance_after, seq) AS balance_php,
        arg_max(rate, seq) FILTER (code = 'USD') AS usd_rate, arg_max(rate, seq) FILTER (code = 'JPY') AS jpy_rate,
        arg_max(rate, seq) FILTER (code = 'GBP') AS gbp_rate, arg_max(rate, seq) FILTER (code = 'EUR') AS eur_rate,
        arg_max(rate, seq) FILTER (code = 'CNY') AS cny_rate, max(seq) AS last_seq
    FROM ledger GROUP BY session_id
)
SELECT session_id,
    CASE WHEN saved.last_seq IS NULL THEN 'inserted' WHEN closing.last_seq > saved.last_seq THEN 'updated'
        ELSE 'unchanged' END AS action,
    coalesce(new_name, holder_name) AS holder_name, closing.* EXCLUDE (session_id, new_name)
FROM closing LEFT JOIN saved USING (session_id)
UNION ALL BY NAME
SELECT session_id, 'quarantined' AS action FROM unsound
