SELECT session_id, seq, op, code, amount, src_rate AS rate, amount_php, reason
FROM {priced_commands} WHERE op IN ('deposit', 'withdraw')
