"""Input table definitions and their schemas.

A job's ``source`` is a data directory that holds each table as ``<name>.parquet``, either a single file or a
directory of files. It may also be a mapping from table names to batch or streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.domain import CURRENCY_LABELS
from tillbook.functions.sql import literal_list
from tillbook.sources.files import glob_paths

Source = str | Mapping[str, DataFrame]


@dataclass(frozen=True)
class InputTable:
    """An input table definition. Rows with the same ``key`` are duplicate deliveries of one record."""

    name: str
    schema: str
    key: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read all rows as delivered, including duplicates."""
        if isinstance(source, Mapping):
            return self._conformed(source[self.name])
        return spark.read.schema(self.schema).parquet(self.path(source))

    def read_stream(
        self, spark: SparkSession, source: Source, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, processing a directory's files oldest first."""
        if isinstance(source, Mapping):
            return self._conformed(source[self.name])
        if not glob_paths(spark, self.path(source)):
            raise FileNotFoundError(self.path(source))
        # By default Spark skips new files dated more than a week before the latest, such as restored files.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a single file only if its path is given as a glob.
        return reader.parquet(f"{source}/{{{self.name}.parquet}}")

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                df[field.name].cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )


COMMANDS = InputTable(
    "commands",
    "session_id bigint, seq bigint, op string, currency_raw string, currency2_raw string, amount_raw string, "
    "name_raw string, days_raw string, entered_at timestamp, received_at timestamp",
    key=("session_id", "seq"),
)
CONSOLE_LINES = InputTable(
    "console_lines",
    "script_id bigint, line_no bigint, line_text string",
    key=("script_id", "line_no"),
)
OPENING_STATE = InputTable(
    "opening_state",
    "session_id bigint, holder_name string, balance_php double, rates array<struct<code: string, rate: double>>, "
    "annual_rate double, last_seq bigint",
    key=("session_id",),
)
ACCOUNTS = InputTable(
    "accounts",
    "account_key bigint, holder_name string, balance_php double, annual_rate double, term_days int",
    key=("account_key",),
)
CONVERSIONS = InputTable(
    "conversions",
    "conversion_id bigint, account_key bigint, amount double, src string, dst string, "
    "requested_at timestamp, received_at timestamp",
    key=("conversion_id",),
)
RATE_QUOTES = InputTable(
    "rate_quotes",
    "quote_id bigint, desk string, code string, rate double, quoted_at timestamp, received_at timestamp",
    key=("quote_id",),
)
RATE_CARD = InputTable("rate_card", "code string, rate double", key=("code",))

TABLES = (
    COMMANDS,
    CONSOLE_LINES,
    OPENING_STATE,
    ACCOUNTS,
    CONVERSIONS,
    RATE_QUOTES,
    RATE_CARD,
)


def build_currency_table(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the six currencies: ``code``, menu number ``idx``, ``label`` and ``is_base``."""
    rows = (
        [code, idx, label]
        for idx, (code, label) in enumerate(CURRENCY_LABELS.items(), 1)
    )
    values_sql = ", ".join(f"({literal_list(row)})" for row in rows)
    return spark.sql(
        f"SELECT *, code = 'PHP' AS is_base FROM VALUES {values_sql} AS currencies(code, idx, label)"
    )
