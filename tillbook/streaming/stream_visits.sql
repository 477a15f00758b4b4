WITH dated AS (
    SELECT *,
        epoch_us(entered_at) - lag(epoch_us(entered_at)) OVER (PARTITION BY session_id ORDER BY entered_at) AS idle
    FROM (SELECT DISTINCT session_id, seq, entered_at FROM commands WHERE entered_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800000000) OVER (PARTITION BY session_id ORDER BY entered_at) AS visit FROM dated
)
SELECT session_id, min(entered_at) AS started_at, max(entered_at) AS ended_at, count(*) AS n_commands,
    count(reason) AS n_failed
FROM numbered JOIN {validate_commands} USING (session_id, seq) GROUP BY session_id, visit
