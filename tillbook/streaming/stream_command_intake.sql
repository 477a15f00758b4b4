WITH deliveries AS (
    SELECT session_id, seq, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS copies
    FROM commands GROUP BY ALL
)
SELECT received_date, count(*) - count(reason) AS n_good, count(reason) AS n_quarantined,
    sum(copies - 1)::BIGINT AS n_repeats
FROM deliveries JOIN {validate_commands} USING (session_id, seq) GROUP BY received_date
