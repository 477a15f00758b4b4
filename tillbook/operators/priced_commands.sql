-- Each distinct command with its raw and typed fields, priced at the rates that its session recorded before it.
WITH checked AS {validate_commands}, writes AS (
    SELECT session_id, seq, code, amount AS rate FROM checked WHERE op = 'record_rate' AND amount IS NOT NULL
), rated AS (
    SELECT checked.*,
        if(checked.code = 'PHP', 1, source.rate) AS src_rate, if(code2 = 'PHP', 1, target.rate) AS dst_rate,
        source.seq AS rate_seq
    FROM checked
    ASOF LEFT JOIN writes AS source
        ON source.session_id = checked.session_id AND source.code = checked.code AND checked.seq > source.seq
    ASOF LEFT JOIN writes AS target
        ON target.session_id = checked.session_id AND target.code = code2 AND checked.seq > target.seq
)
SELECT * EXCLUDE (reason),
    CASE WHEN reason IS NOT NULL OR op NOT IN ('deposit', 'withdraw', 'exchange') THEN reason
        WHEN src_rate IS NULL THEN 'RATE_UNSET:' || code
        WHEN dst_rate IS NULL AND op = 'exchange' THEN 'RATE_UNSET:' || code2 END AS reason,
    CASE WHEN op IN ('deposit', 'withdraw') THEN amount * src_rate END AS amount_php,
    amount * (src_rate / dst_rate) AS converted,
    count(holder_name) OVER (PARTITION BY session_id ORDER BY seq) AS generation,
    make_timestamp(epoch_us(entered_at))::DATE AS entry_date,
    1::DOUBLE AS growth
FROM rated JOIN (SELECT DISTINCT * EXCLUDE (op) FROM commands) USING (session_id, seq)
