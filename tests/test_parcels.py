"""Packing streaming rows uses bounded memory, regardless of how many rows a task reads."""

import numpy as np
import pyarrow as pa

from tillbook.streaming import keyed


def test_pack_batches_bounds_memory_and_preserves_all_rows():
    def generate_batches():
        for start in range(0, 200_000, 2000):
            ids = np.arange(start, start + 2000)
            columns = {"key": ids // 50, "lane": 0 * ids, "position": ids % 50}
            yield pa.record_batch(
                columns | {"row": [f"{row_id:0200}" for row_id in ids]}
            )

    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    output_ids = []
    for packed_batch in keyed._pack_batches(generate_batches()):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        output_ids += [
            int(row)
            for rows in packed_batch["rows"].to_pylist()
            for row in rows.split(",")
        ]
    assert sorted(output_ids) == list(range(200_000))
    assert max(allocated_bytes) < 40 << 20
