WITH fields AS (SELECT *, 10 - length(rate_text) AS room FROM {account_fields}),
characters AS (SELECT account_key, unicode(unnest(regexp_extract_all(name_text, '(?s).'))) AS code_point FROM fields),
measured AS (
    SELECT account_key, sum(width)::INTEGER AS name_width
    FROM characters JOIN {character_widths} USING (code_point)
    GROUP BY account_key
)
SELECT account_key, name_width, concat_ws(' ',
    repeat(' ', 20 - length(key_text)) || key_text,
    name_text || repeat(' ', 32 - name_width),
    repeat(' ', 10 - length(balance_text)) || balance_text,
    repeat(' ', room // 2) || rate_text || repeat(' ', room - room // 2),
    repeat(' ', 10 - length(term_text)) || term_text) AS line_text
FROM fields JOIN measured USING (account_key)
