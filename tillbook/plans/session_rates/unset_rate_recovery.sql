WITH ledger AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS step FROM {priced_commands})
SELECT refused.session_id, refused.seq, refused.op, refused.reason[12:] AS code,
    writes.seq AS recorded_seq, writes.amount AS rate, writes.step - refused.step - 1 AS n_between
FROM (FROM ledger WHERE reason LIKE 'RATE_UNSET:%') AS refused
ASOF LEFT JOIN (FROM ledger WHERE op = 'record_rate' AND amount IS NOT NULL) AS writes
    ON writes.session_id = refused.session_id AND writes.code = refused.reason[12:] AND refused.seq < writes.seq
