WITH asking AS (FROM {validate_commands} WHERE reason IS NULL AND op IN ('deposit', 'withdraw', 'exchange')),
needs AS (
    SELECT session_id, code, count(*) AS n_commands
    FROM (SELECT session_id, seq, code FROM asking
        UNION SELECT session_id, seq, code2 FROM asking WHERE op = 'exchange')
    GROUP BY ALL
)
SELECT session_id, code, n_commands, opening_state.session_id IS NOT NULL AS has_state,
    [entry.rate FOR entry IN rates IF entry.code = needs.code][1] AS rate
FROM needs LEFT JOIN opening_state USING (session_id)
