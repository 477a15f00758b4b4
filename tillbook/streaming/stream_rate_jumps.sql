SELECT quote_id, code, rate, lag(quote_id) OVER succession AS previous_quote_id,
    lag(rate) OVER succession AS previous_rate, rate / previous_rate AS ratio
FROM {current_quotes}
WINDOW succession AS (PARTITION BY code ORDER BY standing)
QUALIFY ratio > 1.05 OR ratio < 0.95
