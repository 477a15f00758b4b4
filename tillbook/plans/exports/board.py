"""Export the bank's closing cross rates as a plain-text rate board."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.domain import CODES
from tillbook.functions.money import format_money
from tillbook.functions.sql import columns, literal, to_aliased_columns, when
from tillbook.functions.text import align_left, align_right
from tillbook.functions.utc import utc_epoch_day
from tillbook.operators.bank_rates import QUOTE_STRUCT, card_rates, good_quotes
from tillbook.operators.spreading import explode_range
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import RATE_CARD, RATE_QUOTES, Source
from tillbook.sources.workspace import checkpoint


def daily_rate_board(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    digits: int = 2,
    placeholder: str = "NA",
    width: int = 10,
) -> DataFrame:
    """Render closing cross rates as seven aligned lines per UTC day, from the first valid quote to the last.

    A header is followed by one line per currency with its price in every other. A currency with no quote yet
    falls back to its card rate, and missing rates are rendered as ``placeholder``. Cells are never truncated.
    Publishes the text as 'boards', ordered by date and line number.
    """
    quotes = RATE_QUOTES.read(spark, source)
    card = RATE_CARD.read(spark, source)
    row_rates = ", ".join(
        f"struct({literal(code)} AS label, {code} AS rate)" for code in CODES
    )
    rows = _closing_rates(quotes, card).selectExpr(
        "*", f"posexplode(array(NULL, {row_rates})) AS (place, own)"
    )
    cross_rates = rows.withColumns(
        columns(**{code: f"own.rate / {code}" for code in CODES})
    )
    cell_exprs = {
        code: f"IF(place = 0, {literal(code)}, {format_money(code, digits, placeholder)})"
        for code in CODES
    }
    cells = cross_rates.withColumns(
        columns(label="coalesce(own.label, string(board_date))", **cell_exprs)
    )
    line = ", ".join(
        [align_left("label", width), *(align_right(code, width) for code in CODES)]
    )
    lines = checkpoint(
        cells.selectExpr(
            "board_date", "place + 1 AS line_no", f"concat_ws(' ', {line}) AS line_text"
        )
    )
    with OutputFolder(spark, out_dir).new_run() as run:
        run.write_text("boards", lines.select("line_text"))
    return lines


def dealers_rate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``daily_rate_board`` with the dealing room's layout, which uses four decimal places."""
    return daily_rate_board(spark, data_dir, digits=4, placeholder="-", width=12)


def _closing_rates(quotes: DataFrame, card: DataFrame) -> DataFrame:
    """Return forward-filled closing rates ordered by ``board_date``, with one column per currency.

    The unpartitioned window processes only one row per quoted day.
    """
    fallback_rates = dict(card_rates(card).take(len(CODES)))
    last_quotes = {
        code: f"max({when(f'code = {literal(code)}', QUOTE_STRUCT)}).rate"
        for code in CODES
    }
    quoted_days = (
        good_quotes(quotes)
        .groupBy(*to_aliased_columns(first_day=utc_epoch_day("quoted_at")))
        .agg(*to_aliased_columns(**last_quotes))
    )
    day_window = "OVER (ORDER BY first_day)"
    filled_rates = {
        code: f"coalesce(last({code}, true) {day_window}, {literal(fallback_rates[code])})"
        for code in CODES
    }
    intervals = quoted_days.withColumns(
        columns(
            last_day=f"coalesce(lead(first_day) {day_window} - 1, first_day)",
            **filled_rates,
        )
    )
    daily_rates = explode_range(
        intervals, "day", "first_day", "last_day", sort_by=["first_day"]
    )
    return daily_rates.selectExpr("date_from_unix_date(int(day)) AS board_date", *CODES)
