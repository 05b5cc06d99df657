"""Tables updated incrementally from ledger loads, always matching a full rebuild.

A late-arriving or duplicate row can replace the current version of a transaction, changing its
date, type, amount or user. No watermark bounds the lateness, so the current version of each
transaction is persisted in a journal, and each load is converted into a changelog of inserts and
retractions.

Load IDs are increasing. Replaying a load ID, or resending old rows under a new one, is a no-op.
Each directory holds one cohort: use a new one when the configuration or the accounts change.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstuse.cohort.labels import count_labels, signup_window_totals
from firstuse.cohort.ledger import (
    transaction_dedup_order,
    get_valid_transactions,
    within_window,
)
from firstuse.cohort.profiles import get_cohort_members
from firstuse.config import CohortConfig
from firstuse.functions.numbers import cents_to_currency
from firstuse.sources.incremental import NO_LOAD, IncrementalTable
from firstuse.sources.tables import Tables

_TX_VERSION_FIELDS = {
    "user_id": "string",
    "signup_date": "date",
    "tx_date": "date",
    "tx_type": "string",
    "cents": "bigint",
}
_TX_VERSION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TX_VERSION_FIELDS.items()
)
_JOURNAL_SCHEMA = f"tx_id bigint, tx_ts timestamp_ltz, {_TX_VERSION_SCHEMA}, replaces struct<{_TX_VERSION_SCHEMA}>"
_LABEL_SCHEMA = """
    user_id string, activation_date_30d date, tx_30d_count bigint, tx_30d_amount double,
    label_activated_30d int, label_5tx_30d int, latest_tx_date date, signup_date date,
    days array<struct<tx_date date, tx_count bigint, amounts bigint, cents decimal(38,0)>>"""
_DAILY_SCHEMA = """
    tx_date date, tx_type string, tx_count bigint, amounts bigint, cents decimal(38,0),
    new_user_tx_count bigint"""


class TransactionJournal:
    """History of every accepted transaction version, each with the version it replaced."""

    def __init__(self, tables: Tables, config: CohortConfig, path: str) -> None:
        self._tables, self._config = tables, config
        self._entries = IncrementalTable(
            tables.spark, path, _JOURNAL_SCHEMA, ("tx_id",)
        )

    def record(self, ledger: DataFrame, load: int) -> None:
        """Append the load's transactions that are new or supersede the current version."""
        if not self._entries.is_pending(load):
            return
        incoming = get_valid_transactions(self._tables, self._config, ledger)
        if self._entries.last_load() == NO_LOAD:
            self._entries.write(load, incoming.withColumn("replaces", F.lit(None)))
            return
        candidates = incoming.withColumn("is_new", F.lit(True)).unionByName(
            self._counted_so_far(ledger).withColumn("is_new", F.lit(False))
        )
        dedup_window = Window.partitionBy("tx_id").orderBy(
            *transaction_dedup_order(), "is_new"
        )
        ranked = candidates.withColumns(
            {
                "place": F.row_number().over(dedup_window),
                "replaces": F.lead(F.struct(*_TX_VERSION_FIELDS)).over(dedup_window),
            }
        )
        self._entries.write(load, ranked.filter("is_new AND place = 1"))

    def _counted_so_far(self, ledger: DataFrame) -> DataFrame:
        """Return the current stored versions of the load's transactions, using file pruning."""
        tx_ids = ledger.select(F.col("transaction_identifier").alias("tx_id"))
        candidates = self._entries.versions_near(tx_ids)
        matched = candidates.drop("replaces").join(
            tx_ids.distinct(), "tx_id", "left_semi"
        )
        return self._entries.newest(matched)

    def changes(self, after_load: int) -> DataFrame:
        """Return inserts and retractions from loads after ``after_load``, as additive deltas.

        ``tx_count`` is 1 or -1 and multiplies ``cents``; ``amounts`` counts non-null amounts.
        """
        entries = self._entries.written_after(after_load)
        inserts = entries.selectExpr(*_TX_VERSION_FIELDS, "1 AS tx_count")
        retractions = entries.filter("replaces.user_id IS NOT NULL").selectExpr(
            "replaces.*", "-1"
        )
        return inserts.union(retractions).withColumns(
            {
                "amounts": F.expr("if(cents IS NULL, 0, tx_count)"),
                "cents": F.expr("cast(cents AS decimal(19,0)) * tx_count"),
            }
        )


class LabelTable:
    """Incrementally maintained table of activation labels for every cohort user.

    Each row also stores the user's daily totals, bounded in size by the number of calendar days.
    A load applies its deltas to those totals without rereading the user's earlier transactions.
    """

    def __init__(self, tables: Tables, config: CohortConfig, path: str) -> None:
        self.folder = path
        self._tables = tables
        self._config = config
        self._journal = TransactionJournal(tables, config, f"{path}/journal")
        self._labels = IncrementalTable(
            tables.spark, f"{path}/labels", _LABEL_SCHEMA, ("user_id",)
        )

    def merge(self, ledger: DataFrame, load: int) -> None:
        """Merge ledger rows. The first load writes all users; later loads upsert affected users."""
        if not self._labels.is_pending(load):
            return
        self._journal.record(ledger, load)
        last_load = self._labels.last_load()
        changes = self._journal.changes(last_load).drop("tx_type")
        if last_load == NO_LOAD:
            members = get_cohort_members(self._tables, self._config)
            users = members.join(
                self._totals(changes).drop("signup_date"), "user_id", "left"
            )
        else:
            affected_users = changes.select("user_id").distinct()
            candidates = self._labels.versions_near(affected_users)
            existing = self._labels.newest(
                candidates.join(affected_users, "user_id", "semi")
            )
            existing_daily = existing.select("user_id", "signup_date", F.inline("days"))
            users = self._totals(changes.unionByName(existing_daily))
        labelled = users.fillna({"tx_30d_count": 0}).withColumns(
            count_labels(self._config)
        )
        self._labels.write(load, labelled)

    def _totals(self, partial_totals: DataFrame) -> DataFrame:
        """Roll up partial daily totals per user, nulling the date of days with a net count of 0."""
        daily = partial_totals.groupBy("user_id", "signup_date", "tx_date").agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum("amounts").alias("amounts"),
            F.when(F.sum("amounts") > 0, F.sum("cents")).alias("cents"),
        )
        is_active = F.col("tx_count") > 0
        day_struct = F.struct("tx_date", "tx_count", "amounts", "cents")
        return (
            daily.withColumn("tx_date", F.when(is_active, F.col("tx_date")))
            .repartition("user_id")
            .groupBy("user_id", "signup_date")
            .agg(
                *signup_window_totals(self._config),
                F.max("tx_date").alias("latest_tx_date"),
                F.collect_list(F.when(is_active, day_struct)).alias("days"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current labels, one row per cohort user."""
        return self._labels.read().drop("signup_date", "days")

    def compared_with(self, load: int) -> DataFrame:
        """Return current labels with each user's count as of ``load`` and a label change flag."""
        snapshot = self._labels.read(before=load + 1).selectExpr(
            "user_id",
            "tx_30d_count AS count_before",
            "array(label_activated_30d, label_5tx_30d) AS labels_before",
        )
        has_changed = F.expr(
            "array(label_activated_30d, label_5tx_30d) != labels_before"
        )
        comparison = (
            self.read()
            .join(snapshot, "user_id")
            .withColumn("labels_changed", has_changed)
        )
        return comparison.drop("labels_before")


class DailyTotalsTable:
    """Incrementally maintained table of transaction totals by local date and type."""

    def __init__(self, tables: Tables, config: CohortConfig, path: str) -> None:
        self.folder, self._config = path, config
        self._journal = TransactionJournal(tables, config, f"{path}/journal")
        self._totals = IncrementalTable(
            tables.spark, f"{path}/totals", _DAILY_SCHEMA, ("tx_date", "tx_type")
        )

    def merge(self, ledger: DataFrame, load: int) -> None:
        """Merge ledger rows, applying their net deltas to the affected dates and types."""
        if not self._totals.is_pending(load):
            return
        self._journal.record(ledger, load)
        is_new_user_tx = within_window("signup_date", self._config.window_days)
        changes = self._journal.changes(self._totals.last_load()).withColumn(
            "new_user_tx_count", F.when(is_new_user_tx, F.col("tx_count")).otherwise(0)
        )
        existing = self._totals.read()
        measures = [name for name in existing.columns if name not in self._totals.keys]
        updated = (
            changes.select(*existing.columns, F.lit(True).alias("touched"))
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(*self._totals.keys)
            .agg(
                F.max("touched").alias("touched"),
                *[F.sum(name).alias(name) for name in measures],
            )
        )
        self._totals.write(load, updated.filter("touched"))

    def read(self) -> DataFrame:
        """Return one row per date and type that has transactions."""
        amount = F.when(F.col("amounts") > 0, cents_to_currency(F.col("cents"))).alias(
            "tx_amount"
        )
        totals = self._totals.read().filter("tx_count > 0")
        return totals.select(
            "tx_date", "tx_type", "tx_count", amount, "new_user_tx_count"
        )
