"""Find the shingles that each document shares with others, in one pass over the texts.

Shingles that occur in exactly the same documents are interchangeable, so they are aggregated into a
weighted *bundle*. Two near duplicates share hundreds of shingles but only one or two bundles.
Shingles unique to one document are omitted, since only their count matters.

A set of documents is identified by its *signature*, the sum of their hashed ids, which supports partial
aggregation. Within a slice of texts, the documents containing a shingle form a *group* (or party). Each
slice emits the shingle once, with its group's signature, so even a shingle that occurs in every document
adds little shuffle data.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.functions.sql import to_aliased_columns
from tillbook.llm.batches import (
    release_memory,
    map_batches,
    find_run_starts,
    splitmix64,
    hash_shingles,
    iter_text_slices,
    sanitise_text,
)
from tillbook.llm.frames import get_shuffle_partitions
from tillbook.sources.workspace import cached

# Shingles are bucketed by hash. Each bucket holds the shingles of about this much text, regardless of corpus size.
BUCKET_TEXT_BYTES = 8 << 20

# A group is keyed by its lowest id and the signature of its other members, which is usually 0 and compresses well.
_GROUP_DTYPE = np.dtype([("leader", "<i8"), ("others", "<i8"), ("n_members", "<i4")])
_MEMBER_DTYPE = np.dtype(
    [("leader", "<i8"), ("others", "<i8"), ("doc_id", "<i8"), ("size", "<i8")]
)
_OVERLAP_COLUMNS = (
    "leader",
    "others",
    "signature",
    "n_holders",
    "anchor",
    "bundle",
    "weight",
)
_BUCKET_RESULT_SCHEMA = pa.schema(
    dict.fromkeys((*_MEMBER_DTYPE.names, *_OVERLAP_COLUMNS), pa.int64())
)

# A hash's high bits select its bucket, so only the low 55 bits are shuffled, plus a bit that flags the start of a group.
_SHINGLE_DTYPE = np.dtype([("sent", "V7"), ("bucket", "u1")])


@contextmanager
def shared_bundles(docs: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield each document's shingle set ``size`` and its shared ``bundles``. Requires a unique ``doc_id``.

    Bundles follow one global order, rarest first. Each has its document count as ``n_holders``, its minimum
    shingle hash as ``bundle``, its ``weight``, and its lowest document id as ``anchor``. Materialize the result
    inside the ``with`` block, which caches an intermediate DataFrame that is read twice.
    """
    n_partitions = get_shuffle_partitions(docs)
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = n_partitions * max(
        1, round(text_bytes / BUCKET_TEXT_BYTES / n_partitions)
    )
    # Sorting makes the slices deterministic, so a retried task produces the same output.
    texts = docs.select(
        "doc_id", sanitise_text("text").alias("text")
    ).sortWithinPartitions("doc_id")
    payloads = map_batches(
        texts,
        partial(_partition_shingles, width, n_buckets),
        "bucket int, shingles binary, parties binary, members binary",
    )
    buckets = payloads.repartitionById(n_partitions, "bucket").groupBy("bucket")
    bucket_results = buckets.applyInArrow(
        _reduce_bucket,
        ", ".join(f"{name} bigint" for name in _BUCKET_RESULT_SCHEMA.names),
    )
    merge_exprs = {"bundle": "min(bundle)", "weight": "sum(weight)"}
    merged = bucket_results.groupBy(*bucket_results.drop(*merge_exprs).columns).agg(
        *to_aliased_columns(**merge_exprs)
    )

    members = merged.filter("doc_id IS NOT NULL").select(*_MEMBER_DTYPE.names)
    overlaps = merged.filter("doc_id IS NULL").selectExpr(
        "leader", "others", "struct(n_holders, bundle, weight, anchor) AS share"
    )
    doc_bundles = members.join(overlaps, ["leader", "others"], "left")
    with cached(merged):
        yield doc_bundles.groupBy("doc_id", "size").agg(
            *to_aliased_columns(bundles="sort_array(collect_list(share))")
        )


def _partition_shingles(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each slice of texts to one payload per bucket, spreading group membership records evenly across them."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingles, groups, members = _group_shingles(
                batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice], width
            )
            buckets = ((shingles >> 32) * n_buckets >> 32).astype(np.int32)
            group_order = np.lexsort((groups["leader"], buckets))
            shingles = shingles[group_order]
            groups = groups.take(group_order)
            run_starts = find_run_starts(buckets, groups["leader"], groups["others"])

            member_buckets = (splitmix64(members["doc_id"]) % n_buckets).astype(
                np.int32
            )
            used_buckets = np.union1d(buckets[find_run_starts(buckets)], member_buckets)
            payloads = {
                "shingles": _split_by_bucket(
                    _pack_shingles(shingles, run_starts), buckets, used_buckets
                ),
                "parties": _split_by_bucket(
                    _pack_groups(groups.take(run_starts), buckets[run_starts]),
                    buckets[run_starts],
                    used_buckets,
                ),
                "members": _split_by_bucket(
                    members.take(member_buckets.argsort()),
                    np.sort(member_buckets),
                    used_buckets,
                ),
            }
            yield pa.record_batch({"bucket": used_buckets} | payloads)


def _group_shingles(
    ids: np.ndarray, texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each shingle's group, and the group members. ``ids`` must be ascending."""
    doc_indices, hashes = hash_shingles(texts, width)
    hash_order = hashes.argsort(kind="stable")
    distinct = hash_order[find_run_starts(hashes[hash_order], doc_indices[hash_order])]
    doc_indices = doc_indices[distinct]
    hashes = hashes[distinct]
    run_starts = find_run_starts(hashes)
    id_hashes = splitmix64(ids).view(np.int64)[doc_indices]
    groups = np.zeros(len(run_starts), _GROUP_DTYPE)
    groups["leader"] = ids[doc_indices[run_starts]]
    groups["others"] = np.add.reduceat(id_hashes, run_starts) - id_hashes[run_starts]
    groups["n_members"] = n_members = np.diff(run_starts, append=len(hashes))

    # Each document also forms a singleton group, so its size is reported even if it has no shingles.
    is_shared = np.repeat(n_members > 1, n_members)
    shared_groups = groups[n_members > 1]
    member_indices = np.append(np.arange(len(ids)), doc_indices[is_shared])
    members = np.zeros(len(member_indices), _MEMBER_DTYPE)
    members["leader"] = np.append(
        ids, np.repeat(shared_groups["leader"], shared_groups["n_members"])
    )
    members["others"][len(ids) :] = np.repeat(
        shared_groups["others"], shared_groups["n_members"]
    )
    members["doc_id"], members["size"] = (
        ids[member_indices],
        np.bincount(doc_indices, minlength=len(ids))[member_indices],
    )
    return (
        hashes[run_starts],
        groups,
        _deduplicate_sorted(members, "leader", "others", "doc_id"),
    )


def _reduce_bucket(parcels: pa.Table) -> pa.Table:
    """Reduce one bucket to each group's partial aggregates of shared bundles, followed by the membership records."""
    members = _concat_buffers(parcels["members"], _MEMBER_DTYPE)
    tables = [
        _BUCKET_RESULT_SCHEMA.empty_table(),
        _aggregate_shared_shingles(parcels),
        pa.table({name: members[name] for name in _MEMBER_DTYPE.names}),
    ]
    release_memory()
    return pa.concat_tables(tables, promote_options="default")


def _aggregate_shared_shingles(parcels: pa.Table) -> pa.Table:
    shingles, group_indices = _unpack_shingles(
        parcels["shingles"], parcels["bucket"][0].as_py()
    )
    groups = _unpack_groups(parcels["parties"])
    hash_order = shingles.argsort()
    shingles, group_indices = shingles[hash_order], group_indices[hash_order]
    n_groups = np.diff(find_run_starts(shingles), append=len(shingles))
    is_shared = (
        np.repeat(n_groups > 1, n_groups) | (groups["n_members"] > 1)[group_indices]
    )
    shingles, groups = shingles[is_shared], groups.take(group_indices[is_shared])
    run_starts = find_run_starts(shingles)

    def aggregate_by_shingle(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values, run_starts, dtype=np.int64),
            np.diff(run_starts, append=len(shingles)),
        )

    key_columns = {
        "leader": groups["leader"],
        "others": groups["others"],
        "signature": aggregate_by_shingle(
            np.add, splitmix64(groups["leader"]).view(np.int64) + groups["others"]
        ),
        "n_holders": aggregate_by_shingle(np.add, groups["n_members"]),
        "anchor": aggregate_by_shingle(np.minimum, groups["leader"]),
    }
    grouped = pa.table(key_columns | {"shingle": shingles}).group_by(
        list(key_columns), use_threads=False
    )
    aggregated = grouped.aggregate([("shingle", "min"), ("shingle", "count")])
    return aggregated.rename_columns(
        {"shingle_min": "bundle", "shingle_count": "weight"}
    )


def _deduplicate_sorted(records: np.ndarray, *names: str) -> np.ndarray:
    records = records.take(np.lexsort([records[name] for name in names]))
    return records.take(find_run_starts(*(records[name] for name in names)))


def _pack_shingles(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Pack the hashes for the shuffle, flagging each index in ``firsts`` as the start of a new group."""
    flagged = shingles << 1
    flagged[firsts] |= 1
    return flagged.view(_SHINGLE_DTYPE)["sent"].copy()


def _unpack_shingles(
    packed: pa.ChunkedArray, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one bucket's payloads into shingle hashes and the group index of each hash."""
    low_bytes = _concat_buffers(packed, _SHINGLE_DTYPE["sent"])
    records = np.empty(len(low_bytes), _SHINGLE_DTYPE)
    records["sent"], records["bucket"] = low_bytes, bucket % 256
    flagged = records.view("<i8")
    return flagged >> 1, np.cumsum(flagged & 1) - 1


def _pack_groups(parties: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Delta-encode ``leader`` within each bucket's payload, so that most records are identical."""
    encoded = parties.copy()
    bucket_starts = find_run_starts(buckets)
    encoded["leader"][1:] -= parties["leader"][:-1]
    encoded["leader"][bucket_starts] = parties["leader"][bucket_starts]
    return encoded


def _unpack_groups(packed: pa.ChunkedArray) -> np.ndarray:
    groups = _concat_buffers(packed, _GROUP_DTYPE).copy()
    counts = pc.binary_length(packed).to_numpy() // _GROUP_DTYPE.itemsize
    prefix_sums = np.append(0, np.cumsum(groups["leader"]))
    groups["leader"] = prefix_sums[1:] - np.repeat(
        prefix_sums[np.cumsum(counts) - counts], counts
    )
    return groups


def _split_by_bucket(
    values: np.ndarray, buckets: np.ndarray, used_buckets: np.ndarray
) -> pa.Array:
    """Split ``values``, which must be sorted by ``buckets``, into one binary value per bucket in ``used_buckets``."""
    offsets = (
        np.append(buckets.searchsorted(used_buckets), len(values)) * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(used_buckets), buffers).cast(
        pa.binary()
    )


def _concat_buffers(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
