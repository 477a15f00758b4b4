-- The commands for which their session has another with a higher seq and an earlier arrival.
SELECT DISTINCT session_id, seq
FROM commands AS own
WHERE EXISTS (
    FROM commands AS other
    WHERE other.session_id = own.session_id AND other.seq > own.seq AND other.received_at < own.received_at
)
