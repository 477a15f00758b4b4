WITH late AS {late_commands}, on_time AS (FROM commands ANTI JOIN late USING (session_id, seq))
SELECT * FROM (WITH commands AS (FROM on_time) FROM {ledger_replay})
UNION ALL
SELECT DISTINCT session_id, seq, op, 'rejected', 'LATE_COMMAND', NULL, NULL, NULL
FROM commands SEMI JOIN late USING (session_id, seq)
