WITH returns AS (
    SELECT code, quote_date,
        ln(median_rate / lag(median_rate) OVER (PARTITION BY code ORDER BY quote_date)) AS log_return
    FROM {daily_rate_bars}
)
SELECT code, quote_date, log_return,
    CASE WHEN count(log_return) OVER span = 20 THEN stddev_samp(log_return) OVER span END AS volatility,
    CASE WHEN regr_count(log_return, usd) OVER span >= 10 AND isfinite(corr(log_return, usd) OVER span)
        THEN corr(log_return, usd) OVER span END AS usd_correlation
FROM returns LEFT JOIN (SELECT quote_date, log_return AS usd FROM returns WHERE code = 'USD') USING (quote_date)
WINDOW span AS (PARTITION BY code ORDER BY quote_date ROWS 19 PRECEDING)
