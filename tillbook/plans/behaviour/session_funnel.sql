WITH applied AS (FROM {full_ledger} WHERE status = 'applied'),
registered AS (SELECT session_id, min(seq) AS reached FROM applied WHERE op = 'register' GROUP BY ALL),
rated AS (
    SELECT session_id, min(seq) AS reached FROM applied JOIN registered USING (session_id)
    WHERE op = 'record_rate' AND seq > registered.reached GROUP BY ALL
), funded AS (
    SELECT session_id, min(seq) AS reached FROM applied JOIN rated USING (session_id)
    WHERE op = 'deposit' AND code != 'PHP' AND seq > rated.reached GROUP BY ALL
), withdrew AS (
    SELECT session_id, min(seq) AS reached FROM applied JOIN funded USING (session_id)
    WHERE op = 'withdraw' AND seq > funded.reached GROUP BY ALL
), cohorts AS (
    SELECT session_id, date_trunc('week', make_timestamp(epoch_us(min(received_at))))::DATE AS cohort_week
    FROM commands GROUP BY session_id
)
SELECT cohort_week, count(*) AS n_sessions, count(registered.reached) AS n_registered, count(rated.reached) AS n_rated,
    count(funded.reached) AS n_funded, count(withdrew.reached) AS n_withdrew
FROM cohorts LEFT JOIN registered USING (session_id) LEFT JOIN rated USING (session_id)
LEFT JOIN funded USING (session_id) LEFT JOIN withdrew USING (session_id)
GROUP BY cohort_week
