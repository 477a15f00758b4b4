-- Each menu choice of each script with the fields that it read, found by stepping from choice to choice.
WITH RECURSIVE lines AS (SELECT DISTINCT script_id, line_no, coalesce(line_text, '') AS text FROM console_lines),
texts AS (SELECT text FROM lines), choices AS (SELECT text AS choice FROM lines),
ahead AS (
    SELECT script_id, line_no AS seq, trim(text, E' \t\r\n') AS word,
        row_number() OVER script AS place, count(*) OVER (PARTITION BY script_id) AS n_lines,
        list(text) OVER (script ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS next,
        lead(code) OVER script AS next_code, lead(number, 2) OVER script AS next_number
    FROM lines JOIN {typed_numbers} USING (text) JOIN {typed_selections} ON choice = text
    WINDOW script AS (PARTITION BY script_id ORDER BY line_no)
), candidates AS MATERIALIZED (
    SELECT *,
        CASE word WHEN '0' THEN NULL WHEN '1' THEN 'register' WHEN '2' THEN 'deposit' WHEN '3' THEN 'withdraw'
            WHEN '4' THEN 'exchange' WHEN '5' THEN 'record_rate' WHEN '6' THEN 'show_interest' ELSE 'invalid' END AS op,
        CASE WHEN op IS NULL OR op = 'invalid' THEN 0
            WHEN op IN ('register', 'show_interest') THEN 1
            WHEN next_code IS NULL OR op = 'record_rate' AND next_code = 'PHP' THEN 1
            WHEN op != 'exchange' OR next_number IS NULL THEN 2
            ELSE 3 END AS n_fields,
        CASE WHEN op IS NULL THEN 'exit'
            WHEN trim(next[n_fields + 1], E' \t\r\n') NOT IN ('Y', 'y') THEN 'declined'
            WHEN place + n_fields + 1 >= n_lines THEN 'end_of_input' END AS end_reason
    FROM ahead
), turns AS (
    FROM candidates WHERE place = 1
    UNION ALL
    SELECT candidates.* FROM turns JOIN candidates
        ON candidates.script_id = turns.script_id AND candidates.place = turns.place + turns.n_fields + 2
    WHERE turns.end_reason IS NULL
)
SELECT script_id, seq, op,
    CASE WHEN op IN ('deposit', 'withdraw', 'exchange', 'record_rate') THEN coalesce(next[1], '') END AS currency_raw,
    CASE WHEN n_fields = 3 THEN coalesce(next[3], '') END AS currency2_raw,
    CASE WHEN n_fields >= 2 THEN coalesce(next[2], '') END AS amount_raw,
    CASE WHEN op = 'register' THEN coalesce(next[1], '') END AS name_raw,
    CASE WHEN op = 'show_interest' THEN coalesce(next[1], '') END AS days_raw,
    end_reason, greatest(0, n_lines - place - if(op IS NULL, 0, n_fields + 1)) AS lines_left
FROM turns
