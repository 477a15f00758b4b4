WITH RECURSIVE names AS MATERIALIZED
    (SELECT DISTINCT session_id, holder_name FROM {validate_names} WHERE reason IS NULL),
reach(session_id, origin) AS (
    SELECT session_id, session_id FROM names
    UNION
    SELECT other.session_id, origin FROM reach JOIN names USING (session_id) JOIN names AS other USING (holder_name)
    WHERE origin < other.session_id
), members AS (SELECT session_id, min(origin) AS group_id FROM reach GROUP BY session_id),
sizes AS (
    SELECT group_id, count(DISTINCT session_id) AS n_sessions, count(DISTINCT holder_name) AS n_names
    FROM members JOIN names USING (session_id) GROUP BY group_id
)
SELECT session_id, group_id, n_sessions, n_names FROM members JOIN sizes USING (group_id)
