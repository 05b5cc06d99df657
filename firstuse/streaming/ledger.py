"""Incremental updates to labels and daily totals from the ledger stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firstuse.cohort.refresh import DailyTotalsTable, LabelTable
from firstuse.streaming.deliveries import start


def start_ledger_merge(
    ledger_df: DataFrame,
    target: LabelTable | DailyTotalsTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the target table. This query must be the table's only writer.

    The batch ID is used as the load number, which makes the merge idempotent: if Spark replays a
    batch after a restart, the table recognises the ID and no transaction is counted twice.
    """
    return start(
        ledger_df.writeStream.foreachBatch(target.merge),
        target.folder,
        trigger_interval,
    )
