WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n FROM {good_quotes}
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT code, card_rate AS old_rate, coalesce(winners.rate, card_rate) AS rate, quote_id, quoted_at,
    coalesce(n, 0) AS n_quotes,
    CASE WHEN n IS NULL THEN 'kept' WHEN card_rate IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {card_rates} LEFT JOIN winners USING (code)
