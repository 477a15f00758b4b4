WITH kinds AS (
    SELECT session_id, seq, if(reason = 'INVALID_OP', reason, op || (reason IS NULL)::VARCHAR) AS kind
    FROM {full_ledger}
), transitions AS (
    SELECT *, lag(kind) OVER (PARTITION BY session_id ORDER BY seq) AS earlier FROM kinds
), scored AS (
    SELECT *, CASE WHEN earlier IS NOT NULL
        THEN (count(*) OVER (PARTITION BY earlier, kind) + 1) / (count(*) OVER (PARTITION BY earlier) + 13)
            END AS chance
    FROM transitions
)
SELECT session_id, count(chance) AS n_transitions, avg(-ln(chance)) AS surprise,
    first(seq ORDER BY chance, seq) FILTER (chance IS NOT NULL) AS rarest_seq
FROM scored GROUP BY session_id
