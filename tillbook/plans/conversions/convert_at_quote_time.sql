SELECT conversion_id, src, dst, src_rate, dst_rate, converted, amount_php, reason FROM {priced_requests}
