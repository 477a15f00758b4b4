-- The usable posted rate of each currency.
SELECT code, CASE WHEN code = 'PHP' THEN 1 WHEN isfinite(rate) AND rate > 0 THEN rate END AS card_rate
FROM {currencies} LEFT JOIN rate_card USING (code)
