WITH paid AS (
    SELECT session_id, seq, amount_php, epoch_us(entered_at) AS micros FROM {priced_commands}
    WHERE op = 'deposit' AND isfinite(amount_php) AND entered_at IS NOT NULL
)
SELECT session_id, own.seq, count(*) AS n_deposits,
    sum(other.amount_php) AS total_php, max(other.amount_php) AS largest_php
FROM paid AS own JOIN paid AS other USING (session_id)
WHERE other.micros > own.micros - 86400000000 AND other.micros <= own.micros
GROUP BY ALL
