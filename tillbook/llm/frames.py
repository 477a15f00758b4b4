"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    octet_length,
    to_json,
)

# A table is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def pack_columns(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    return rows.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(rows: DataFrame, *added: str) -> DataFrame:
    """Unpack the ``row`` struct and include the ``added`` working columns, replacing any with the same name."""
    row = col("row")
    for name in added:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per non-null ``key``. Full rows are shuffled only if a key repeats."""
    rows = rows.filter(f"{key} IS NOT NULL")
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    return unpack_columns(
        pack_columns(rows, key)
        .groupBy(key)
        .agg(expr(f"max_by(row, (row.{order_by}, to_json(row))) AS row"))
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. A generator prevents re-evaluation by later projections or filters."""
    return inline(array(struct))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows``."""
    packed = pack_columns(rows, expand_struct(struct))
    return unpack_columns(packed, *packed.columns[1:])


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a materialised lookup table with one row per ``key``.

    A small lookup table is broadcast. Otherwise ``rows`` are salted on ``salt_by``, which should vary within a
    key, and each lookup row is replicated for every salt its key occurs with. Unique keys need no salting.
    """
    row_bytes = octet_length(to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    if (lookup.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    if salt_by is None:
        return rows.join(lookup, key, how)
    salted = rows.withColumn(
        "_salt", expr(f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(rows)})")
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
