WITH known AS (
    FROM {current_quotes} QUALIFY standing = max(standing) OVER (PARTITION BY code, received_at)
), rated AS (
    SELECT conversion_id, amount, source.quote_id AS from_id, target.quote_id AS to_id,
        if(src = 'PHP', 1, source.rate) AS from_rate, if(dst = 'PHP', 1, target.rate) AS to_rate,
        CASE WHEN checked.reason IS NOT NULL THEN checked.reason
            WHEN from_rate IS NULL THEN 'RATE_UNSET:' || src
            WHEN to_rate IS NULL THEN 'RATE_UNSET:' || dst END AS reason
    FROM {validate_conversions} AS checked
    JOIN (SELECT DISTINCT conversion_id, amount, received_at AS asked_at FROM conversions) USING (conversion_id)
    ASOF LEFT JOIN known AS source ON source.code = src AND asked_at >= source.received_at
    ASOF LEFT JOIN known AS target ON target.code = dst AND asked_at >= target.received_at
)
SELECT conversion_id, if(reason IS NULL, amount * (from_rate / to_rate), NULL) AS converted,
    if(reason IS NULL, from_id, NULL) AS src_quote_id, if(reason IS NULL, to_id, NULL) AS dst_quote_id, reason
FROM rated
