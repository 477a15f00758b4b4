WITH rates AS {record_rates}
SELECT session_id, source.code AS src, target.code AS dst, source.rate / target.rate AS cross_rate
FROM rates AS source JOIN rates AS target USING (session_id)
