WITH fields AS (SELECT *, 10 - length(rate_text) AS room FROM {account_fields})
SELECT account_key, concat_ws(' ',
    repeat(' ', 20 - length(key_text)) || key_text,
    name_text || repeat(' ', 32 - length(name_text)),
    repeat(' ', 10 - length(balance_text)) || balance_text,
    repeat(' ', room // 2) || rate_text || repeat(' ', room - room // 2),
    repeat(' ', 10 - length(term_text)) || term_text) AS line_text
FROM fields
