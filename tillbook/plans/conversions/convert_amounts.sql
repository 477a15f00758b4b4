WITH judged AS (
    SELECT *, source.card_rate / target.card_rate AS cross_rate,
        CASE WHEN reason IS NOT NULL THEN reason
            WHEN source.card_rate IS NULL THEN 'RATE_UNSET:' || src
            WHEN target.card_rate IS NULL THEN 'RATE_UNSET:' || dst END AS failure
    FROM {validate_conversions} JOIN (SELECT DISTINCT conversion_id, amount FROM conversions) USING (conversion_id)
    LEFT JOIN {card_rates} AS source ON source.code = src
    LEFT JOIN {card_rates} AS target ON target.code = dst
)
SELECT conversion_id, src, dst, if(failure IS NULL, amount * cross_rate, NULL) AS converted, failure AS reason
FROM judged
