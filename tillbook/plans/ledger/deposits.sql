SELECT session_id, seq, generation, code, amount, amount_php,
    sum(amount_php) OVER (PARTITION BY session_id, generation ORDER BY seq) AS running_php,
    sum(amount_php) OVER (PARTITION BY session_id, generation) AS total_php
FROM {priced_commands} WHERE op = 'deposit' AND reason IS NULL
