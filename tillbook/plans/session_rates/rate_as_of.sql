SELECT session_id, seq,
    last(if(op = 'record_rate' AND code = 'USD', amount, NULL) IGNORE NULLS) OVER earlier AS usd_rate,
    last(if(op = 'record_rate' AND code = 'JPY', amount, NULL) IGNORE NULLS) OVER earlier AS jpy_rate,
    last(if(op = 'record_rate' AND code = 'GBP', amount, NULL) IGNORE NULLS) OVER earlier AS gbp_rate,
    last(if(op = 'record_rate' AND code = 'EUR', amount, NULL) IGNORE NULLS) OVER earlier AS eur_rate,
    last(if(op = 'record_rate' AND code = 'CNY', amount, NULL) IGNORE NULLS) OVER earlier AS cny_rate
FROM {validate_commands}
WINDOW earlier AS (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
