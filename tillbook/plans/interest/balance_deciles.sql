WITH placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY balance_php, account_key) - 1) // count(*) OVER ())::INT AS decile
    FROM {valid_accounts}
)
SELECT decile, count(*) AS n_accounts, min(balance_php) AS lowest_php, max(balance_php) AS highest_php,
    sum(balance_php) AS total_php, sum(balance_php * (annual_rate / 365)) AS daily_interest_php,
    total_php / nullif(sum(sum(balance_php)) OVER (), 0) AS balance_share
FROM placed GROUP BY decile
