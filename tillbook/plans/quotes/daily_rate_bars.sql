SELECT code, quote_date, count(*) AS n_quotes, first(rate ORDER BY quoted_at, quote_id) AS open_rate,
    max(rate) AS high_rate, min(rate) AS low_rate, last(rate ORDER BY quoted_at, quote_id) AS close_rate,
    list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
FROM {good_quotes} GROUP BY code, quote_date
