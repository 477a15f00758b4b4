WITH trades AS (FROM {priced_requests} WHERE reason IS NULL AND src != dst), days AS (
    SELECT code, trade_date, sum(if(code = src, amount, 0)) AS units_in, sum(if(code = dst, converted, 0)) AS units_out
    FROM trades JOIN {currencies} ON code IN (src, dst) GROUP BY ALL
), positions AS (
    SELECT *, sum(units_in - units_out) OVER (PARTITION BY code ORDER BY trade_date) AS net_units FROM days
)
SELECT positions.*, net_units * if(positions.code = 'PHP', 1, rate) AS value_php
FROM positions ASOF LEFT JOIN {rate_history} AS bank
    ON bank.code = positions.code AND epoch_us(trade_date + 1) > epoch_us(valid_from)
