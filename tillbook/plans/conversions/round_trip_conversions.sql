WITH trades AS (FROM {priced_requests} WHERE reason IS NULL AND src != dst)
SELECT there.conversion_id, there.account_key, there.src, there.dst, back.conversion_id AS reverse_id,
    (epoch_us(back.requested_at) - epoch_us(there.requested_at)) / 1e6 AS gap_seconds,
    (there.src_rate / there.dst_rate) * (back.src_rate / back.dst_rate) AS return_factor
FROM trades AS there JOIN trades AS back
    ON back.account_key = there.account_key AND back.src = there.dst AND back.dst = there.src
WHERE gap_seconds > 0 AND gap_seconds <= 3600
QUALIFY row_number() OVER (PARTITION BY there.conversion_id ORDER BY back.requested_at, back.conversion_id) = 1
