WITH live AS MATERIALIZED {stream_ledger}, restated AS MATERIALIZED {ledger_replay}
SELECT session_id, seq, live.reason IS NOT DISTINCT FROM 'LATE_COMMAND' AS was_late,
    live.status AS old_status, live.reason AS old_reason,
    restated.status AS new_status, restated.reason AS new_reason, restated.balance_after AS new_balance_after
FROM live JOIN restated USING (session_id, seq)
WHERE live.status != restated.status OR live.reason IS DISTINCT FROM restated.reason
