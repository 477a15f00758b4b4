"""Late-arrival handling for the live ledger, which rejects commands that arrive out of order."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import columns, when
from tillbook.operators.ordering import AFTER, Ordering
from tillbook.operators.validation import TYPED_FIELDS

# The earliest arrival time of any command with a higher seq. A command received after this is late.
OVERTAKEN_AT = AFTER.min("received_at")

ON_TIME = "NOT (reason <=> 'LATE_COMMAND')"


def reject_late_commands(parsed_df: DataFrame, order: Ordering) -> DataFrame:
    """Reject as LATE_COMMAND any command received after a higher ``seq``, or at or below the ``saved`` state's last one."""
    is_late = "overtaken_at < received_at" + (
        " OR seq <= saved.last_seq" if "saved" in parsed_df.columns else ""
    )
    nullified_fields = {name: f"IF({is_late}, NULL, {name})" for name in TYPED_FIELDS}
    arrivals_df = order.running(parsed_df, overtaken_at=OVERTAKEN_AT)
    return arrivals_df.withColumns(
        columns(reason=f"IF({is_late}, 'LATE_COMMAND', reason)", **nullified_fields)
    )


def nullify_late_balances(ledger: DataFrame) -> DataFrame:
    """Set the balances of late commands to null, since they are not part of the applied sequence."""
    return ledger.withColumns(
        columns(
            **{
                name: when(ON_TIME, name)
                for name in ("balance_before", "balance_after")
            }
        )
    )
