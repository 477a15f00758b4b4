WITH printed AS (
    SELECT account_key, max(balance) < 1e13 AS has_cents,
        sum(try_cast(replace(printf('%.2f', interest), '.', '') AS BIGINT)) AS daily,
        try_cast(replace(printf('%.2f', arg_max(balance, day)), '.', '') AS BIGINT)
            - try_cast(replace(printf('%.2f', any_value(balance_php)), '.', '') AS BIGINT) AS growth
    FROM {interest_schedule} JOIN accounts USING (account_key) GROUP BY account_key
)
SELECT account_key, if(has_cents, daily, NULL)::BIGINT AS daily_cents, if(has_cents, growth, NULL) AS growth_cents,
    daily_cents - growth_cents AS gap_cents
FROM printed
