WITH archive AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq, line_no) AS place FROM {statement_lines}
)
SELECT session_id, coalesce(place, 0) AS position, place IS NOT NULL AS found, seq, line_text
FROM opening_state LEFT JOIN archive USING (session_id)
