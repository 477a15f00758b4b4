"""Process text with NumPy in size-bounded Arrow batches, and hash word shingles."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tillbook.llm.frames import get_shuffle_partitions

# A task's intermediate arrays use a few dozen times as much memory as the text slice it is processing.
SLICE_BYTES = 2 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2**64 divided by the golden ratio: an odd multiplier whose bits are well mixed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(text: Column | str) -> Column:
    """Make ``text`` safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``SLICE_BYTES``, without splitting an individual string."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in small batches, releasing worker memory after each partition."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], np.ndarray],
    output_columns: Sequence[str],
) -> DataFrame:
    """Group by the integer column ``key`` and map each group to an integer matrix with ``output_columns``.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in a single batch.
    """

    def process_groups(groups: list[list[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        if groups:
            matrices = [
                func(pa.concat_batches(chunks) if chunks[1:] else chunks[0])
                for chunks in groups
            ]
            yield pa.record_batch(
                list(np.vstack(matrices).T), names=list(output_columns)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups, last_key = [], None
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            runs = [
                [batch[start:end]]
                for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)])
            ]
            if keys[0] == last_key:
                groups[-1] += runs.pop(0)
            *complete_groups, pending_group = groups + runs
            yield from process_groups(complete_groups)
            groups, last_key = [pending_group], keys[-1]
        yield from process_groups(groups)

    sorted_df = df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(
        key
    )
    return map_batches(
        sorted_df,
        process_partition,
        ", ".join(f"{name} bigint" for name in output_columns),
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""
    _limit_arrow_batch_size(SparkSession.active())

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays(
                [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
            )
            for texts in batches
        )
        release_memory()

    return arrow_udf(process_partition, result_type)(sanitise_text(text))


def release_memory() -> None:
    """Return freed memory to the OS. An idle worker would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured, as each batch is copied several times off-heap."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of ``matrix`` to a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_matrix(
    packed: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    """Deserialise the output of ``pack_matrix`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in all ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to 64-bit integers, so that every input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every shingle of ``shingle_size`` words, including duplicates.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle, and one with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]

    n_words = np.bincount(text_indices, minlength=len(texts))
    words_remaining = np.cumsum(n_words)[text_indices] - np.arange(len(text_indices))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + np.roll(hashes, -offset) * (
            words_remaining > offset
        )
    is_complete = words_remaining >= np.minimum(n_words, shingle_size)[text_indices]
    return text_indices[is_complete], splitmix64(shingles[is_complete])
