WITH writes AS (FROM {validate_commands} WHERE op = 'record_rate' AND amount IS NOT NULL),
slots AS (SELECT DISTINCT session_id, code FROM commands, {currencies})
SELECT session_id, code, if(code = 'PHP', 1, arg_max(amount, writes.seq)) AS rate, max(writes.seq) AS seq,
    count(writes.seq) AS n_writes
FROM slots LEFT JOIN writes USING (session_id, code)
GROUP BY session_id, code
