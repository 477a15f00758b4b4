-- The quotes that were the greatest of their currency when they arrived, with their rank among all its quotes.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY quoted_at, quote_id) AS standing FROM {good_quotes}
)
SELECT * FROM ranked QUALIFY standing = max(standing) OVER (PARTITION BY code ORDER BY received_at, quote_id)
