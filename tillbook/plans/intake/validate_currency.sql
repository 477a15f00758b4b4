WITH fields AS (
    SELECT 'conversions' AS feed, conversion_id AS record_id, 'src' AS field_name, src AS raw_text FROM conversions
    UNION SELECT 'conversions', conversion_id, 'dst', dst FROM conversions
    UNION SELECT 'rate_quotes', quote_id, 'code', code FROM rate_quotes
)
SELECT fields.*, code,
    CASE WHEN raw_text IS NULL THEN 'MISSING_CURRENCY' WHEN code IS NULL THEN 'INVALID_CURRENCY' END AS reason
FROM fields LEFT JOIN {currencies} ON code = upper(trim(raw_text, E' \t\r\n'))
