WITH deliveries AS (
    SELECT session_id, seq, entered_at, count(*) AS copies,
        seq - lag(seq) OVER (PARTITION BY session_id ORDER BY seq) AS step
    FROM commands GROUP BY session_id, seq, entered_at
)
SELECT session_id, count(*) AS n_commands, sum(copies - 1)::BIGINT AS n_repeats,
    min(seq) AS first_seq, max(seq) AS last_seq,
    count(*) FILTER (step > 1) AS n_gaps, coalesce(sum(step - 1), 0)::BIGINT AS n_missing,
    count(late.seq) AS n_late, count(*) FILTER (entered_at IS NULL) AS n_undated
FROM deliveries LEFT JOIN {late_commands} AS late USING (session_id, seq)
GROUP BY session_id
