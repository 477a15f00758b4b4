"""Output columns for valid and invalid rows in batch and streaming jobs, and the quarantine step that splits them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.ledger import COMMAND_KEY
from tillbook.operators.validation import (
    RAW_FIELDS,
    TYPED_FIELDS,
    filter_invalid,
    passing,
)
from tillbook.sources.outputs import OutputFolder

VALID_COMMAND_COLUMNS = [*COMMAND_KEY, "op", *TYPED_FIELDS, "entered_at", "received_at"]
INVALID_COMMAND_COLUMNS = [
    *COMMAND_KEY,
    "op",
    *RAW_FIELDS,
    "entered_at",
    "received_at",
    "reason",
]
REJECT_COLUMNS = [*COMMAND_KEY, "op", *RAW_FIELDS, "reason"]

VALID_REQUEST_COLUMNS = [
    "conversion_id",
    "account_key",
    "amount",
    "src",
    "dst",
    "requested_at",
    "received_at",
]
INVALID_REQUEST_COLUMNS = [
    *VALID_REQUEST_COLUMNS,
    "src_raw",
    "dst_raw",
    "bad_field",
    "reason",
]
PRICED_REQUEST_COLUMNS = [
    *VALID_REQUEST_COLUMNS,
    "src_rate",
    "dst_rate",
    "converted",
    "amount_php",
]

VALID_QUOTE_COLUMNS = ["quote_id", "desk", "code", "rate", "quoted_at", "received_at"]
INVALID_QUOTE_COLUMNS = [*VALID_QUOTE_COLUMNS, "code_raw", "reason"]

VALID_ACCOUNT_COLUMNS = [
    "account_key",
    "holder_name",
    "name_reason",
    "balance_php",
    "annual_rate",
    "term_days",
]
INVALID_ACCOUNT_COLUMNS = [*VALID_ACCOUNT_COLUMNS, "name_raw", "reason"]


def publish_with_quarantine(
    validated: DataFrame,
    out_dir: str | None,
    table: str,
    valid_columns: Sequence[str],
    quarantine_columns: Sequence[str],
    drop_repeats: bool = False,
) -> DataFrame:
    """Write valid rows to ``table`` and invalid rows to 'quarantine', and return their union.

    With ``drop_repeats``, rows are deduplicated after the split so that each row is shuffled only once.
    """
    valid_df = passing(validated).selectExpr(*valid_columns)
    invalid_df = filter_invalid(validated).selectExpr(*quarantine_columns)
    if drop_repeats:
        valid_df = valid_df.distinct()
        invalid_df = invalid_df.distinct()
    with OutputFolder(validated.sparkSession, out_dir).new_run() as run:
        published = run.write_all(**{table: valid_df}, quarantine=invalid_df)
    return published[table].unionByName(
        published["quarantine"], allowMissingColumns=True
    )
