"""Per-session state in RocksDB, so that the cost of a micro-batch depends on its size and not on the stream's history.

A keyed operator sends all new rows of a key to one task, which does not scale to unbounded sessions. Each key's
positions are therefore split into *lanes*, ranges of ``spark.tillbook.maxKeyRows`` that are distributed
independently. Each lane deduplicates deliveries by tracking the positions it has seen.

* A *regular* key has all its rows in the primary lane, which starts at position 0. A ``StateMachine`` processes
  them there, and only keys present in the batch are processed and published.
* A key becomes *long* with its first row in any other lane. Its primary lane then hands off its state, and
  all its new rows pass through to the block operators, which distribute them across tasks. The states of
  these few keys are stored in the 'long_states' table.

Routing depends only on position, so a retried batch is routed the same way.

Each operator call and each state access costs as much as processing dozens of rows. Lanes are therefore hashed
into ``spark.tillbook.stateShards`` *shards*, the operator's grouping key, and each shard stores its lanes in small
*pages*. A large batch amortizes state access over each page, and a small one accesses at most one page per key.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState, ValueState

from tillbook.functions.sql import to_aliased_columns
from tillbook.operators.ordering import max_key_rows
from tillbook.sources.files import glob_paths
from tillbook.sources.outputs import OutputFolder, Run, bucket_expr
from tillbook.sources.workspace import checkpoint, stage
from tillbook.streaming.runner import TriggerConfig, get_or_init_setting, run_stream

# With changelog checkpointing, a commit uploads only the changed states.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A packed record holds many rows, so Spark's record limit is a poor bound on the size of an Arrow batch.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

PRIMARY_LANE = 0

# Lane size is capped because a lane's bitmap stores one bit per position.
MAX_LANE_SIZE = 2**20

# Bytes of rows that a task buffers, deduplicates and packs by lane before the shuffle.
CHUNK_BYTES = 8 << 20

# A task holds the new rows of one shard at a time, so batches of billions of rows need more shards.
STATE_SHARDS_KEY = "spark.tillbook.stateShards"
DEFAULT_SHARDS = 2**14

# With this many shards per task, one shard's parsed rows are small relative to the packed records the task already sorts.
SHARDS_PER_TASK = 64

# A shard doubles its page count when the average number of lanes per page exceeds this threshold.
LANES_PER_PAGE = 32

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StateMachine:
    """Base class for processing a regular key. States and rows are JSON-serializable dictionaries.

    Rows omit null columns and the ``key`` column. Only the state fields in ``state_schema`` are published.
    """

    key: str
    position: str
    state_schema: str

    # Input columns to retain in the operator's output rows. If empty, all are retained.
    kept_columns: tuple[str, ...] = ()

    # The columns that ``advance`` adds to the rows that it returns.
    result_schema = ""

    # Whether to retain all rows and replay them from the initial state when one arrives out of order.
    reorders = False

    def fresh_state(self) -> dict:
        """Return the initial state for a new key."""
        raise NotImplementedError

    def advance(self, state: dict, rows: list[dict]) -> list[dict]:
        """Update ``state`` in place with new ``rows``, which are sorted by position, and return the rows to publish."""
        raise NotImplementedError


@dataclass(frozen=True)
class KeyedBatch:
    """The keyed operator's output for the micro-batch of one ``run``.

    For regular keys, ``rows`` holds the state machine's output and ``states`` the updated states. For long keys,
    ``long_rows`` holds the new rows, or is ``None``, and ``handed_over`` holds the states handed off in this batch.
    If the state machine sets ``reorders``, the handoff also includes all earlier rows.
    """

    key: str
    run: Run
    rows: DataFrame
    states: DataFrame
    long_rows: DataFrame | None
    handed_over: DataFrame

    @cached_property
    def saved_states(self) -> DataFrame:
        """The state of each key in ``long_rows`` before this batch."""
        keys = self.long_rows.select(self.key).distinct()
        stored = self.run.output.look_up(
            "long_states", [self.key], keys, bucket_expr(self.key)
        )
        return checkpoint(
            self.handed_over if stored is None else self.handed_over.unionByName(stored)
        )

    def save_states(self, closing_states: DataFrame) -> DataFrame:
        """Upsert and return the ``closing_states`` of the long keys that changed."""
        closing_states = checkpoint(closing_states)
        unchanged = self.handed_over.join(closing_states, self.key, "left_anti")
        self.run.upsert(
            "long_states",
            unchanged.unionByName(closing_states),
            [self.key],
            bucket_expr(self.key),
        )
        return closing_states


def run_keyed_stream(
    stream: DataFrame,
    machine: StateMachine,
    publish: Callable[[KeyedBatch, Run], None],
    out_dir: str | None,
    pace: TriggerConfig,
    initial_states: DataFrame | None = None,
    default_shards: int = DEFAULT_SHARDS,
    **read_options: bool,
) -> OutputFolder:
    """Apply the keyed operator and call ``run_stream``. ``initial_states`` seeds the state fields of selected keys.

    The columns of ``stream`` must survive a JSON round trip: no timestamps and no non-finite numbers.
    ``read_options`` are the options the stream was read with. They must not change on restart, because retrying
    a batch with different options would leave its states inconsistent with the rows it already published.
    A new stream uses ``default_shards`` unless the Spark session configures a shard count.
    """
    key, position = machine.key, machine.position
    output = OutputFolder(stream.sparkSession, out_dir)
    for name, value in read_options.items():
        if get_or_init_setting(output, name, value) != value:
            raise ValueError(
                f"{output.path} was started with {name}={not value}. Keep that, or use a new folder."
            )
    # The state layout depends on the shard count and lane size, so both are fixed when the stream first starts.
    n_shards = _resolve_shard_count(output, default_shards)
    lane_size = get_or_init_setting(
        output, "lane_size", min(max_key_rows(output.spark), MAX_LANE_SIZE)
    )
    payload_schema = (
        stream.select(*machine.kept_columns)
        if machine.kept_columns
        else stream.drop(key)
    ).schema
    lane_expr = f"{position} DIV {lane_size} - int({position} % {lane_size} < 0)"
    rows = stream.select(
        *to_aliased_columns(
            key=key,
            lane=lane_expr,
            position=position,
            row=f"to_json(struct(* EXCEPT ({key})))",
        )
    )
    shard_expr = f"pmod(xxhash64(key, lane), {n_shards}) AS shard"
    packed_by_shard = (
        rows.mapInArrow(_pack_batches, "key bigint, lane bigint, rows string")
        .selectExpr("*", shard_expr)
        .groupBy("shard")
    )
    if initial_states is not None:
        primary_lanes = initial_states.select(
            *to_aliased_columns(
                key=key,
                lane=f"bigint({PRIMARY_LANE})",
                state=f"struct(* EXCEPT ({key}))",
            )
        )
        lanes_by_shard = primary_lanes.selectExpr("*", shard_expr).groupBy("shard")
        initial_states = lanes_by_shard.agg(
            *to_aliased_columns(homes="collect_list(struct(key, state))")
        ).groupBy("shard")
    row_schema = ", ".join(
        filter(None, [payload_schema.toNullable().toDDL(), machine.result_schema])
    )
    output_schema = f"key bigint, is_long boolean, state struct<{machine.state_schema}>, rows array<struct<{row_schema}>>"
    processed = packed_by_shard.transformWithState(
        _KeyedProcessor(machine, lane_size),
        output_schema,
        "append",
        "none",
        initial_states,
    )

    def publish_lanes(lanes: DataFrame, run: Run) -> None:
        regular_lanes, long_lanes = (
            lanes.withColumnRenamed("key", key).filter(condition)
            for condition in ("NOT is_long", "is_long")
        )
        long_rows = (
            None
            if long_lanes.isEmpty()
            else stage(
                long_lanes.selectExpr(key, "inline(rows)").select(
                    key, *payload_schema.names
                )
            )
        )
        states, handoff_states = (
            df.filter("state IS NOT NULL").select(key, "state.*")
            for df in (regular_lanes, long_lanes)
        )
        publish(
            KeyedBatch(
                key,
                run,
                regular_lanes.selectExpr(key, "inline(rows)"),
                states,
                long_rows,
                handoff_states,
            ),
            run,
        )

    return run_stream(
        processed,
        publish_lanes,
        output.path,
        pace,
        settings=STATE_STORE_CONF | ARROW_BATCH_CONF,
    )


def shards_for_tasks(spark: SparkSession) -> int:
    """Return a shard count sized to the number of state store tasks, for streams whose batches touch a large share of keys."""
    return min(
        DEFAULT_SHARDS,
        SHARDS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _resolve_shard_count(output: OutputFolder, default: int) -> int:
    if glob_paths(output.spark, f"{output.path}/_lane_size=*") and not glob_paths(
        output.spark, f"{output.path}/_shards=*"
    ):
        raise ValueError(
            f"{output.path} keeps its states without shards and cannot be resumed. Use a new folder."
        )
    requested_shards = int(output.spark.conf.get(STATE_SHARDS_KEY, str(default)))
    if requested_shards < 1:
        raise ValueError(
            f"{STATE_SHARDS_KEY} must be at least 1, not {requested_shards}"
        )
    return get_or_init_setting(output, "shards", requested_shards)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield from _pack_by_lane(pa.Table.from_batches(buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield from _pack_by_lane(pa.Table.from_batches(buffer))


def _pack_by_lane(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows and pack them into one record per lane. A null payload tells a primary lane that its key is long."""
    # Sort only the numeric columns; Arrow's grouped aggregates would keep several copies of every JSON string.
    sort_keys = np.column_stack([rows[name] for name in ("key", "lane", "position")])
    sorted_indices = np.lexsort(sort_keys.T[::-1])
    distinct_indices = sorted_indices[_find_group_starts(sort_keys[sorted_indices])]
    lane_offsets = _find_group_starts(sort_keys[distinct_indices, :2])
    json_rows = pa.ListArray.from_arrays(
        np.append(lane_offsets, len(distinct_indices)),
        rows["row"].combine_chunks().take(distinct_indices),
    )
    keys, lanes, _ = sort_keys[distinct_indices[lane_offsets]].T
    yield pa.record_batch(
        {"key": keys, "lane": lanes, "rows": pc.binary_join(json_rows, ",")}
    )
    long_keys = np.unique(keys[lanes != PRIMARY_LANE])
    yield pa.record_batch(
        {
            "key": long_keys,
            "lane": pa.repeat(PRIMARY_LANE, len(long_keys)),
            "rows": pa.nulls(len(long_keys), pa.string()),
        }
    )


def _find_group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    is_start = np.ones(len(sorted_keys), bool)
    is_start[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    return np.flatnonzero(is_start)


@dataclass(slots=True)
class _LaneState:
    """A lane's bitmap of ``seen`` positions, plus the key's ``state`` and journal length while the key is regular."""

    seen: int
    state: dict | None
    n_entries: int = 0


class _ShardState:
    """Paged storage for the lanes of the operator's current shard. Pages are loaded lazily."""

    def __init__(self, size: ValueState, pages: MapState):
        self.size, self.pages = size, pages
        (self.n_stored,) = size.get() or (0,)
        self.n_pages = _required_page_count(self.n_stored)
        self.opened = {}
        self.changed = {}

    def get(self, key: int, lane: int) -> _LaneState | None:
        """Return the lane's stored state, if any, ignoring buffered updates."""
        lane_id = f"{key}/{lane}"
        stored = self._page(_page_index(lane_id, self.n_pages)).get(lane_id)
        return stored and _LaneState(int(stored[0], 16), *stored[1:])

    def put(self, key: int, lane: int, value: _LaneState) -> None:
        """Buffer a lane update until ``save`` is called."""
        self.changed[f"{key}/{lane}"] = [
            f"{value.seen:x}",
            value.state,
            value.n_entries,
        ]

    def save(self) -> None:
        """Write the dirty pages, or rehash and rewrite all pages if the page count grows."""
        dirty_pages = {_page_index(lane_id, self.n_pages) for lane_id in self.changed}
        lanes = {
            lane_id: value
            for index in dirty_pages
            for lane_id, value in self._page(index).items()
        }
        n_lanes = self.n_stored + len(self.changed.keys() - lanes.keys())
        if (n_pages := _required_page_count(n_lanes)) > self.n_pages:
            dirty_pages = range(n_pages)
            lanes = {
                lane_id: value
                for index in range(self.n_pages)
                for lane_id, value in self._page(index).items()
            }
        pages = {index: {} for index in dirty_pages}
        for lane_id, value in (lanes | self.changed).items():
            pages[_page_index(lane_id, n_pages)][lane_id] = value
        for index, page in pages.items():
            self.pages.updateValue((index,), (json.dumps(page),))
        if n_lanes > self.n_stored:
            self.size.update((n_lanes,))

    def _page(self, index: int) -> dict[str, list]:
        if index not in self.opened:
            self.opened[index] = (
                json.loads(self.pages.getValue((index,))[0]) if self.n_stored else {}
            )
        return self.opened[index]


def _required_page_count(n_lanes: int) -> int:
    return 1 << (max(n_lanes - 1, 0) // LANES_PER_PAGE).bit_length()


def _page_index(lane_id: str, n_pages: int) -> int:
    return crc32(lane_id.encode()) % n_pages


class _KeyedProcessor(StatefulProcessor):
    """The keyed operator. It is called once per shard and emits one row per updated lane."""

    def __init__(self, machine: StateMachine, lane_size: int):
        self.machine, self.lane_size = machine, lane_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.size = handle.getValueState("size", "n_lanes bigint")
        self.pages = handle.getMapState("pages", "page bigint", "lanes string")
        if self.machine.reorders:
            self.journal = handle.getMapState(
                "journal", "key bigint, entry bigint", "rows string"
            )

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        shard = _ShardState(self.size, self.pages)
        for primary_lane in initialState.homes:
            shard.put(
                primary_lane["key"],
                PRIMARY_LANE,
                _LaneState(0, self.machine.fresh_state() | primary_lane["state"]),
            )
        shard.save()

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        shard = _ShardState(self.size, self.pages)
        get_position = itemgetter(self.machine.position)
        lanes = {}
        next_positions = {}
        new_rows_by_lane = defaultdict(list)
        long_lane_ids = set()
        for record in rows:
            if (lane_id := (record.key, record.lane)) not in lanes:
                lanes[lane_id] = shard.get(*lane_id) or _LaneState(
                    0,
                    self.machine.fresh_state() if lane_id[1] == PRIMARY_LANE else None,
                )
                next_positions[lane_id] = lanes[lane_id].seen.bit_length()
            if (json_rows := record.rows) is None:
                long_lane_ids.add(lane_id)
                continue
            seen = lanes[lane_id].seen
            new_rows = new_rows_by_lane[lane_id]
            for row in json.loads(f"[{json_rows}]"):
                if not seen & (bit := 1 << get_position(row) % self.lane_size):
                    seen |= bit
                    new_rows.append(row)
            lanes[lane_id].seen = seen

        for lane_id, lane in lanes.items():
            new_rows = new_rows_by_lane[lane_id]
            is_long = lane.state is None or lane_id in long_lane_ids
            if not (new_rows or is_long and lane.state):
                continue
            if self.machine.reorders and lane.state:
                new_rows = self._journalled(
                    lane_id[0], lane, new_rows, is_long, next_positions[lane_id]
                )
            state = lane.state
            output_rows = (
                new_rows
                if is_long
                else self.machine.advance(state, sorted(new_rows, key=get_position))
            )
            shard.put(*lane_id, _LaneState(lane.seen, None) if is_long else lane)
            yield Row(
                key=lane_id[0], is_long=is_long, state=state, rows=tuple(output_rows)
            )
        shard.save()

    def _journalled(
        self,
        key: int,
        lane: _LaneState,
        rows: list[dict],
        is_long: bool,
        next_position: int,
    ) -> list[dict]:
        """Journal a regular key's new ``rows`` and return the rows to process: the full history if ``lane`` is reset."""
        if is_long or min(row[self.machine.position] for row in rows) < next_position:
            entry_keys = [(key, index) for index in range(lane.n_entries)]
            rows = [
                row
                for entry_key in entry_keys
                for row in json.loads(self.journal.getValue(entry_key)[0])
            ] + rows
            for entry_key in entry_keys:
                self.journal.removeKey(entry_key)
            lane.state, lane.n_entries = self.machine.fresh_state(), 0
        if not is_long:
            self.journal.updateValue((key, lane.n_entries), (json.dumps(rows),))
            lane.n_entries += 1
        return rows
