WITH applied AS (FROM {full_ledger} WHERE status = 'applied' AND code != 'PHP')
SELECT taken.session_id, taken.seq, taken.code, paid.seq AS deposit_seq,
    paid.src_rate AS deposit_rate, taken.src_rate AS withdrawal_rate,
    least(paid.amount, taken.amount) AS units, units * (deposit_rate - withdrawal_rate) AS gain_php
FROM (FROM applied WHERE op = 'withdraw') AS taken
ASOF JOIN (FROM applied WHERE op = 'deposit') AS paid
    ON paid.session_id = taken.session_id AND paid.code = taken.code AND taken.seq > paid.seq
WHERE if(paid.generation = taken.generation, withdrawal_rate < deposit_rate, false)
