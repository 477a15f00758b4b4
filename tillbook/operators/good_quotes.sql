-- The distinct quotes that pass their checks, with canonical codes.
SELECT DISTINCT quote_id, desk, checked.code, checked.rate, quoted_at, received_at,
    make_timestamp(epoch_us(quoted_at))::DATE AS quote_date
FROM rate_quotes JOIN {validate_rates} AS checked USING (quote_id)
WHERE reason IS NULL
