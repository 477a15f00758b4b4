"""Pack document pieces into as few training sequences as possible.

The packing plan is built from the length histogram alone, so it covers the whole corpus and stays small.
It maps the n-th piece of each length to a position. Spark numbers the pieces and joins them to the plan.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.functions.sql import columns, to_aliased_columns, when
from tillbook.llm.frames import pack_columns, get_shuffle_partitions, unpack_columns
from tillbook.llm.patterns import plan_layouts
from tillbook.sources.workspace import stage

# Pieces of a frequent length are numbered in hash buckets, sized so that this many fill an average partition.
BUCKETS_PER_PARTITION = 8

# Pieces that should not share a sequence are assigned round-robin to this many shards, each planned separately.
N_SHARDS = 8


def pack_pieces(
    pieces: DataFrame, max_length: int = 4096, apart: str = "0"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, which must be 1 to ``max_length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own position,
    including duplicates; the order of equal-length pieces is unspecified. The integer expression ``apart``,
    such as a copy index, splits the pieces into ``N_SHARDS`` shards that are packed one after another, so
    pieces from different shards never share a sequence. Nulls in other columns have no effect, and empty
    input returns no rows. A null or out-of-range length raises ``ValueError``.
    """
    # The kind column encodes a piece's shard and length as a single integer key.
    kind_expr = (
        f"pmod(coalesce({apart}, 0), {N_SHARDS}) * {max_length + 1} + bigint(length)"
    )
    # Materialise the serial numbers so that a retried task numbers its pieces the same way.
    helper_columns = to_aliased_columns(
        kind=when(f"length >= 1 AND length <= {max_length}", kind_expr),
        serial="monotonically_increasing_id()",
    )
    staged = stage(pack_columns(pieces, *helper_columns))
    histogram = dict(staged.groupBy("kind").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}."
        )

    slots = _plan_slots(pieces.sparkSession, histogram, max_length)
    assigned = (
        _with_piece_numbers(staged, histogram)
        .join(broadcast(slots), "kind")
        .filter("first <= number AND number < end")
    )
    position_columns = columns(
        sequence_id="first_sequence + (number - first) DIV per_sequence",
        offset=f"first_offset + (number - first) % per_sequence * (kind % {max_length + 1})",
    )
    return unpack_columns(assigned.withColumns(position_columns), *position_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id`` with its ``length``, ``token_ids`` and ``pieces`` metadata.

    Pieces with a null or duplicate ``doc_id`` keep their positions, other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, token_ids)))"
    )
    sequences = packed.groupBy("sequence_id").agg(
        *to_aliased_columns(length="sum(length)", held=sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(held, X'', (ids, next) -> concat(ids, next.token_ids)) AS token_ids",
        "transform(held, p -> struct(p.doc_id, p.piece, p.offset, p.length)) AS pieces",
    )


def _with_piece_numbers(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, each piece's zero-based index within its ``kind``.

    There is one bucket per kind plus at most ``BUCKETS_PER_PARTITION`` per partition, which bounds both broadcasts.
    """
    bucket_size = 1 + sum(histogram.values()) // (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces)
    )
    buckets_per_kind = [
        (kind, 1 + count // bucket_size) for kind, count in histogram.items()
    ]
    bucketed = pieces.join(
        broadcast(_table(pieces.sparkSession, buckets_per_kind, "kind", "n_lots")),
        "kind",
    )
    bucketed = bucketed.withColumns(columns(lot="pmod(xxhash64(serial), n_lots)"))
    offset_expr = (
        "sum(count) OVER (PARTITION BY kind ORDER BY lot) - count AS n_earlier"
    )
    bucket_offsets = (
        bucketed.groupBy("kind", "lot").count().selectExpr("kind", "lot", offset_expr)
    )
    number_expr = (
        "n_earlier + row_number() OVER (PARTITION BY kind, lot ORDER BY serial) - 1"
    )
    return bucketed.join(broadcast(bucket_offsets), ["kind", "lot"]).selectExpr(
        "row", "kind", f"{number_expr} AS number"
    )


def _plan_slots(
    spark: SparkSession, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """Build the packing plan: one row per shard, layout and length, mapping a range of piece numbers to positions."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for shard_base, kinds in groupby(
        sorted(histogram), lambda kind: kind - kind % (max_length + 1)
    ):
        for repeats, pieces in plan_layouts(
            {kind - shard_base: histogram[kind] for kind in kinds}, max_length
        ):
            offset = 0
            for length, count in pieces.items():
                first = assigned_counts[shard_base + length]
                slots.append(
                    (
                        shard_base + length,
                        first,
                        first + count * repeats,
                        count,
                        sequence_id,
                        offset,
                    )
                )
                assigned_counts[shard_base + length] += count * repeats
                offset += count * length
            sequence_id += repeats
    return _table(
        spark,
        slots,
        "kind",
        "first",
        "end",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )


def _table(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    arrays = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(arrays, names=column_names))
