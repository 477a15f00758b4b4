WITH prompt AS (
    SELECT DISTINCT session_id, seq, time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(entered_at))) AS quarter
    FROM commands WHERE epoch_us(received_at) - epoch_us(entered_at) <= 3600000000
)
SELECT (quarter - to_minutes(earlier)) AT TIME ZONE 'UTC' AS window_start, count(*) AS n_commands,
    count(reason) AS n_failed, n_failed / n_commands AS failed_share
FROM prompt JOIN {validate_commands} USING (session_id, seq), range(0, 60, 15) AS offsets(earlier)
GROUP BY window_start
