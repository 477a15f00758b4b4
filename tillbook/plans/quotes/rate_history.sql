WITH standing AS (
    FROM {good_quotes} QUALIFY quote_id = max(quote_id) OVER (PARTITION BY code, quoted_at)
), openers AS (
    FROM standing QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY code ORDER BY quoted_at)
)
SELECT code, quoted_at AS valid_from, lead(quoted_at) OVER (PARTITION BY code ORDER BY quoted_at) AS valid_to,
    rate, quote_id
FROM openers
