SELECT desk, code, rate, quote_id, quoted_at FROM {good_quotes}
QUALIFY row_number() OVER (PARTITION BY desk, code ORDER BY quoted_at DESC, quote_id DESC) = 1
