"""Persisted bank rate tables: the current rate card and the history of validity periods."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from tillbook.functions.sql import columns, look_up, to_aliased_columns, when
from tillbook.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    interval_index,
    utc_epoch_day,
)
from tillbook.operators import bank_rates
from tillbook.operators.spreading import explode_range
from tillbook.operators.validation import check_quotes, filter_invalid
from tillbook.plans.publishing import INVALID_QUOTE_COLUMNS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import RATE_CARD, RATE_QUOTES, Source
from tillbook.sources.workspace import checkpoint, stage

_POINT_KEY = ["code", "quoted_at"]
_PERIOD_KEY = ["code", "valid_from"]
_OPEN_END_MICROS = 2**63 - 1


def rate_card_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the quote feed into the posted rate card, keeping the latest valid rate per currency.

    Returns six rows, each with the posted rate, the new rate and the ``action``: 'inserted', 'updated' or 'kept'.

    Publishes 'card' and 'quarantine'. A stored rate is overwritten only by a later quote.
    """
    quotes = RATE_QUOTES.read(spark, source)
    latest_quotes = bank_rates.latest_quotes(
        bank_rates.good_quotes(quotes).distinct(), n_quotes="count(*)"
    )
    posted_rates = bank_rates.card_rates(
        RATE_CARD.read(spark, source)
    ).withColumnRenamed("rate", "old_rate")
    merged = checkpoint(
        posted_rates.join(latest_quotes, "code", "left").selectExpr(
            "code",
            "old_rate",
            "coalesce(rate, old_rate) AS rate",
            "quote_id",
            "quoted_at",
            "coalesce(n_quotes, 0) AS n_quotes",
            "CASE WHEN quote_id IS NULL THEN 'kept' WHEN old_rate IS NULL THEN 'inserted' ELSE 'updated' END AS action",
        )
    )
    output = OutputFolder(spark, out_dir)
    card = merged.select("code", "rate", "quote_id", "quoted_at")
    existing_card = output.latest("card")
    if existing_card is not None:
        card = bank_rates.latest_quotes(
            card.unionByName(existing_card.filter("quote_id IS NOT NULL"))
        )
    invalid_quotes = filter_invalid(check_quotes(quotes)).selectExpr(
        *INVALID_QUOTE_COLUMNS
    )
    with output.new_run() as run:
        run.write_all(card=card, quarantine=invalid_quotes.distinct())
    return merged


def rate_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Maintain each currency's rate history as contiguous, non-overlapping validity periods (SCD Type 2).

    Upserts 'history' by currency and ``valid_from``. A late-arriving quote can split a period at a quote that
    only repeated its rate, so 'points' retains the effective quote for every timestamp. Both tables are
    partitioned by day, and an incremental run rebuilds only the periods containing or adjacent to its quotes.
    """
    output = OutputFolder(spark, out_dir)
    points = new_quotes = stage(
        bank_rates.deduplicate_quotes(
            bank_rates.good_quotes(RATE_QUOTES.read(spark, source))
        )
    )
    history = output.merged("history", _PERIOD_KEY)
    range_ends = {"PHP": "timestamp(NULL)"}
    stale_keys = None
    if history is not None and (ranges := _find_rebuild_ranges(new_quotes, history)):
        partition_days = range(
            min(row.since for row in ranges) // MICROS_PER_DAY,
            max(row.until for row in ranges) // MICROS_PER_DAY + 1,
        )
        existing_points = output.merged("points", _POINT_KEY, parts=partition_days)
        if existing_points is not None:
            points = stage(
                bank_rates.deduplicate_quotes(
                    new_quotes.unionByName(
                        existing_points.filter(_in_ranges_expr(ranges, "quoted_at"))
                    )
                )
            )
        range_ends |= {
            code: f"timestamp_micros({until})"
            for code, _, until in ranges
            if until != _OPEN_END_MICROS
        }
        stale_keys = history.filter(_in_ranges_expr(ranges, "valid_from")).select(
            _PERIOD_KEY
        )
    period_end_columns = columns(
        valid_to=f"coalesce(valid_to, {look_up('code', range_ends)})"
    )
    periods = bank_rates.rate_periods(points).withColumns(period_end_columns)
    with output.new_run() as run:
        run.upsert(
            "points",
            points.join(new_quotes, _POINT_KEY, "left_semi"),
            _POINT_KEY,
            utc_epoch_day("quoted_at"),
        )
        deleted_keys = (
            None
            if stale_keys is None
            else stale_keys.join(periods, _PERIOD_KEY, "left_anti")
        )
        run.upsert(
            "history", periods, _PERIOD_KEY, utc_epoch_day("valid_from"), deleted_keys
        )
    return output.merged("history", _PERIOD_KEY)


def _find_rebuild_ranges(new_quotes: DataFrame, history: DataFrame) -> list[Row]:
    """Collect the time range in which periods may change for each of the few currencies in ``new_quotes``.

    ``since`` and ``until`` are epoch microseconds, spanning the period before the currency's first new quote
    through the period after its last.
    """
    quote_bounds = new_quotes.groupBy("code").agg(
        *to_aliased_columns(earliest="min(quoted_at)", latest="max(quoted_at)")
    )
    range_aggs = to_aliased_columns(
        since=f"unix_micros(coalesce(max({when('valid_from < earliest', 'valid_from')}), min(earliest)))",
        until=f"coalesce(unix_micros(min({when('valid_from > latest', 'valid_to')})), {_OPEN_END_MICROS})",
    )
    history_with_bounds = history.join(broadcast(quote_bounds), "code").unionByName(
        quote_bounds, allowMissingColumns=True
    )
    return history_with_bounds.groupBy("code").agg(*range_aggs).collect()


def _in_ranges_expr(ranges: list[Row], timestamp_column: str) -> str:
    micros = f"unix_micros({timestamp_column})"
    return look_up(
        "code",
        {
            code: f"{micros} >= {since} AND {micros} < {until}"
            for code, since, until in ranges
        },
    )


def time_weighted_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time-weighted average rate per currency and UTC day, including days without quotes.

    A currency's date range runs from its first quote to the last quote of any currency, so only its first day
    can be partially covered.
    """
    quotes = bank_rates.good_quotes(RATE_QUOTES.read(spark, source))
    end_micros = quotes.selectExpr(
        f"({interval_index('unix_micros(max(quoted_at))', MICROS_PER_DAY)} + 1) * {MICROS_PER_DAY}"
    ).scalar()
    periods = (
        bank_rates.with_valid_to(bank_rates.deduplicate_quotes(quotes))
        .withColumn("horizon", end_micros)
        .selectExpr(
            "*",
            "unix_micros(quoted_at) AS since",
            "coalesce(unix_micros(valid_to), horizon) AS until",
        )
    )
    daily_segments = explode_range(
        periods,
        "day",
        interval_index("since", MICROS_PER_DAY),
        interval_index("until - 1", MICROS_PER_DAY),
    ).selectExpr(
        "*",
        "date_from_unix_date(int(day)) AS rate_date",
        f"least(until, (day + 1) * {MICROS_PER_DAY}) - greatest(since, day * {MICROS_PER_DAY}) AS micros",
    )
    return daily_segments.groupBy("code", "rate_date").agg(
        *to_aliased_columns(
            covered_seconds=f"sum(micros) / {MICROS_PER_SECOND}",
            mean_rate=f"sum(rate * (micros / {MICROS_PER_DAY})) / (sum(micros) / {MICROS_PER_DAY})",
            end_rate="max_by(rate, since)",
        )
    )
