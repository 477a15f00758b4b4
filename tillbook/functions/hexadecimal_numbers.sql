-- Each value of texts.text that is a hexadecimal number, written as a decimal one.
-- The mantissa has its first 15 digits, and a last bit that tells whether any more follow.
WITH parts AS (
    SELECT DISTINCT text, unnest(regexp_extract(
        lower(trim(text, E' \t\r\n')), '^([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)(?:p([+-]?[0-9]+))?$',
        ['sign', 'whole', 'fraction', 'power']))
    FROM texts
), scaled AS (
    SELECT text, sign, ltrim(whole || fraction, '0') AS digits,
        ('0x0' || digits[:15])::UBIGINT * 2 + (rtrim(digits[16:], '0') != '')::UBIGINT AS mantissa,
        coalesce(try_cast(power AS DOUBLE), 0) + 4 * (length(digits[16:]) - length(fraction)) - 1 AS exponent
    FROM parts WHERE whole || fraction != ''
)
SELECT text,
    sign || IF(digits = '', 0, mantissa * pow(2, ceil(exponent / 2)) * pow(2, floor(exponent / 2))) AS in_decimal
FROM scaled
