SELECT raw_text, code, reason, count(*) AS n_uses FROM {validate_currency} GROUP BY ALL
