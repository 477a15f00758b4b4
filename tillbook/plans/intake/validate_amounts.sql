SELECT DISTINCT conversion_id, amount, if(isfinite(amount) AND amount > 0, NULL, 'BAD_AMOUNT') AS reason
FROM conversions
