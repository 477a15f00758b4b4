WITH examples AS (
    SELECT code, quote_date, lag(median_rate) OVER (PARTITION BY code ORDER BY quote_date) AS previous_rate,
        median_rate AS actual_rate
    FROM {daily_rate_bars} QUALIFY previous_rate IS NOT NULL
), fits AS (
    SELECT code, count(*) AS n, count(DISTINCT previous_rate) >= 2 AS varies,
        regr_intercept(actual_rate, previous_rate) AS a, regr_slope(actual_rate, previous_rate) AS b
    FROM examples WHERE quote_date < DATE '2024-03-01' GROUP BY code
)
SELECT examples.*, if(varies, a + b * previous_rate, previous_rate) AS forecast_rate, if(varies, b, 1) AS slope,
    coalesce(n, 0) AS n_train
FROM examples LEFT JOIN fits USING (code) WHERE quote_date >= DATE '2024-03-01'
