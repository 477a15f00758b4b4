WITH codes AS {validate_currency}
SELECT conversion_id, source.code AS src, target.code AS dst,
    coalesce(amounts.reason, source.reason, target.reason) AS reason,
    CASE WHEN amounts.reason IS NOT NULL THEN 'amount'
        WHEN source.reason IS NOT NULL THEN 'src'
        WHEN target.reason IS NOT NULL THEN 'dst' END AS bad_field
FROM {validate_amounts} AS amounts
JOIN codes AS source ON source.record_id = conversion_id AND source.field_name = 'src'
JOIN codes AS target ON target.record_id = conversion_id AND target.field_name = 'dst'
