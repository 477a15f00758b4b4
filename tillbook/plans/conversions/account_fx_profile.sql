WITH requests AS (FROM {priced_requests} WHERE account_key IS NOT NULL), favourites AS (
    SELECT account_key, src || '/' || dst AS top_pair FROM requests WHERE reason IS NULL GROUP BY account_key, top_pair
    QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY count(*) DESC, top_pair) = 1
)
SELECT account_key, count(accounts.account_key) > 0 AS is_known, count(conversion_id) AS n_requests,
    count(amount_php) AS n_priced, coalesce(sum(amount_php), 0) AS volume_php, any_value(top_pair) AS top_pair,
    max(requested_at) AS last_requested_at
FROM accounts FULL JOIN requests USING (account_key) LEFT JOIN favourites USING (account_key)
GROUP BY account_key
