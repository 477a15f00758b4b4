WITH judged AS (
    SELECT DISTINCT quote_id, known.code, rate,
        CASE WHEN rate_quotes.code IS NULL THEN 'MISSING_CURRENCY'
            WHEN known.code IS NULL THEN 'INVALID_CURRENCY'
            WHEN known.code = 'PHP' THEN 'PHP_FIXED'
            WHEN (isfinite(rate) AND rate > 0) IS NOT TRUE THEN 'BAD_RATE' END AS reason
    FROM rate_quotes LEFT JOIN {currencies} AS known ON known.code = upper(trim(rate_quotes.code, E' \t\r\n'))
)
SELECT quote_id, code, if(reason IS NULL, rate, NULL) AS rate, reason FROM judged
