WITH ledger AS (SELECT session_id, reason, if(reason = 'INVALID_OP', 'invalid', op) AS op FROM {full_ledger})
SELECT op, reason, count(*) AS n_rejected, count(DISTINCT session_id) AS n_sessions,
    count(*) / (SELECT count(*) FROM ledger AS other WHERE other.op = ledger.op) AS share_of_op
FROM ledger WHERE reason IS NOT NULL GROUP BY op, reason
