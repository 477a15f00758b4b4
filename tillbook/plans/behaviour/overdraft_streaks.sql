WITH runs AS (
    SELECT *, count(*) FILTER (accepted) OVER session AS run, lead(seq) OVER session AS next_seq
    FROM {withdrawals} WINDOW session AS (PARTITION BY session_id ORDER BY seq)
)
SELECT session_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_refused, max(amount_php) AS largest_php,
    last(next_seq ORDER BY seq) AS ended_by_seq
FROM runs WHERE NOT accepted GROUP BY session_id, run HAVING count(*) >= 2
