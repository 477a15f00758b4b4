WITH calendar AS (
    SELECT first_date + unnest(range(last_date - first_date + 1))::INT AS rate_date
    FROM (SELECT min(quote_date) AS first_date, max(quote_date) AS last_date FROM {good_quotes})
), shares AS (
    SELECT code, rate_date, rate, valid_from,
        (least(epoch_us(valid_to), epoch_us(rate_date + 1)) - greatest(epoch_us(valid_from), epoch_us(rate_date))) / 1e6
            AS stood
    FROM {rate_history}, calendar
)
SELECT code, rate_date, sum(stood) AS covered_seconds, sum(rate * stood) / sum(stood) AS mean_rate,
    arg_max(rate, valid_from) AS end_rate
FROM shares WHERE stood > 0 GROUP BY ALL
