SELECT session_id, seq, code AS src, code2 AS dst, amount, src_rate, dst_rate, converted, reason
FROM {priced_commands} WHERE op = 'exchange'
