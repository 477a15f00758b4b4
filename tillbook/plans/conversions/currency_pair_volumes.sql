WITH pairs AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, src, dst, count(*) AS n_requests,
        count(DISTINCT account_key) AS n_accounts, sum(amount_php) AS volume_php,
        sum(converted) / sum(amount) AS realised_rate
    FROM {priced_requests} WHERE reason IS NULL GROUP BY ALL
)
SELECT *, volume_php / nullif(sum(volume_php) OVER (PARTITION BY month_start), 0) AS month_share FROM pairs
