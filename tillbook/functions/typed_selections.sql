-- The currency that each value of choices.choice selects, or why it selects none.
WITH texts AS (
    SELECT DISTINCT choice, regexp_replace(trim(coalesce(choice, ''), E' \t\r\n'), '[\t\r\n\[\]]', '', 'g') AS text
    FROM choices
), resolved AS (
    SELECT choice, text, upper(trim(text, E' \t\r\n')) AS shown,
        CASE WHEN number >= 1 AND number < 7 THEN ['PHP', 'USD', 'JPY', 'GBP', 'EUR', 'CNY'][floor(number)::INT]
            WHEN shown IN ('PHP', 'USD', 'JPY', 'GBP', 'EUR', 'CNY') THEN shown END AS code
    FROM texts JOIN {typed_numbers} USING (text)
)
SELECT choice, shown, code,
    CASE WHEN text = '' THEN 'BLANK_SELECTION' WHEN code IS NULL THEN 'INVALID_CURRENCY' END AS reason
FROM resolved
