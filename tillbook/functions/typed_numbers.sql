-- The number that each value of texts.text spells, or null.
SELECT text,
    CASE WHEN regexp_full_match(bare, '[+-]?(inf|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)', 'i')
        THEN bare::DOUBLE END AS number
FROM (SELECT DISTINCT text, trim(text, E' \t\r\n') AS bare FROM texts)
