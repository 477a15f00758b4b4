-- Each distinct request with the bank rates in force when it was made.
WITH history AS {rate_history}, rated AS (
    SELECT conversion_id, account_key, amount, src, dst, requested_at,
        if(src = 'PHP', 1, source.rate) AS from_rate, if(dst = 'PHP', 1, target.rate) AS to_rate,
        CASE WHEN checked.reason IS NOT NULL THEN checked.reason
            WHEN from_rate IS NULL THEN 'RATE_UNSET:' || src
            WHEN to_rate IS NULL THEN 'RATE_UNSET:' || dst END AS reason
    FROM {validate_conversions} AS checked
    JOIN (SELECT DISTINCT * EXCLUDE (src, dst) FROM conversions) USING (conversion_id)
    ASOF LEFT JOIN history AS source ON source.code = src AND requested_at >= source.valid_from
    ASOF LEFT JOIN history AS target ON target.code = dst AND requested_at >= target.valid_from
)
SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS trade_date,
    if(reason IS NULL, from_rate, NULL) AS src_rate, if(reason IS NULL, to_rate, NULL) AS dst_rate,
    amount * (src_rate / dst_rate) AS converted, amount * src_rate AS amount_php
FROM rated
