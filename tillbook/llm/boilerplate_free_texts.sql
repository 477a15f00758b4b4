WITH lines AS (
    SELECT doc_id, source, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS split FROM documents)
), spread AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed,
        trimmed != '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 5
            AND doc_id > min(doc_id) OVER (PARTITION BY trimmed) AS removed
    FROM lines
)
SELECT doc_id,
    CASE WHEN text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text,
    count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN spread USING (doc_id)
GROUP BY doc_id, documents.text
