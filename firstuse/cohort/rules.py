"""Apply and audit the rule sets that classify transaction types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVATION_RULES = "activation"
UNCLASSIFIED = -1

# Activation channels and the type name substrings that map to them. The first match wins.
ACTIVATION_CHANNELS = (
    ("P2P", ("P2P",)),
    ("QR", ("QR",)),
    ("SPEI/Transfer", ("SPEI", "TRANSFER")),
    ("CashIn_Store", ("CASH_IN_AT_STORE",)),
    ("Card", ("CARD",)),
)


def activation_channel(tx_type: Column) -> Column:
    """Map a transaction type to its activation channel, or ``Other`` if unmatched or null."""
    matches = [
        F.when(tx_type.contains(substring), channel)
        for channel, substrings in ACTIVATION_CHANNELS
        for substring in substrings
    ]
    return F.coalesce(*matches, F.lit("Other"))


def with_first_tx_class(
    df: DataFrame, rules: DataFrame, rule_set: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the class of ``first_tx_type`` per its latest rule in the set, or null."""
    class_lookup = (
        rules.filter(F.col("rule_set") == rule_set)
        .groupBy(F.col("transaction_type").alias("first_tx_type"))
        .agg(F.max_by("tx_class", "rule_id").alias(output_col))
    )
    return df.join(class_lookup, "first_tx_type", "left")


def with_true_class(
    df: DataFrame, rules: DataFrame, rule_set: str, num_classes: int, label_col: str
) -> DataFrame:
    """Add ``true_class``: null unless the user activated with a class in ``[0, num_classes)``."""
    has_valid_class = (F.col(label_col) == 1) & F.col("true_class").between(
        0, num_classes - 1
    )
    classified = with_first_tx_class(df, rules, rule_set, "true_class")
    return classified.withColumn(
        "true_class", F.when(has_valid_class, F.col("true_class"))
    )


def compute_remap_impact(
    activated_users: DataFrame, rules: DataFrame, old_set: str, new_set: str
) -> DataFrame:
    """Count activated users by old and new class when one rule set replaces another.

    Users are pre-aggregated by type, so the joins and the window process only those counts.
    """
    type_counts = activated_users.groupBy("first_tx_type").count()
    type_counts = with_first_tx_class(type_counts, rules, old_set, "old_class")
    type_counts = with_first_tx_class(type_counts, rules, new_set, "new_class")
    transitions = (
        type_counts.fillna(UNCLASSIFIED, ["old_class", "new_class"])
        .groupBy("old_class", "new_class")
        .agg(F.sum("count").alias("n_users"), F.count("first_tx_type").alias("n_types"))
    )
    global_window = Window.partitionBy()
    return transitions.withColumn(
        "user_share", F.col("n_users") / F.sum("n_users").over(global_window)
    )


def audit_rules(rules: DataFrame, tx_types: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report duplicates, conflicts, unknown types and ledger coverage per rule set and type."""
    rule_stats = rules.groupBy("rule_set", "transaction_type").agg(
        F.count("*").alias("n_entries"),
        F.max_by("tx_class", "rule_id").alias("tx_class"),
        F.expr("coalesce(min(tx_class) < max(tx_class), false) AS has_conflict"),
    )
    known_types = tx_types.select(
        "transaction_type", F.lit(True).alias("is_known")
    ).distinct()
    usage = (
        ledger.join(tx_types, "transaction_type_identifier")
        .groupBy("transaction_type")
        .agg(
            F.count_distinct("transaction_identifier").alias("n_transactions"),
            F.count_distinct("user_identifier").alias("n_users"),
        )
    )
    return (
        rule_stats.join(known_types, "transaction_type", "left")
        .join(usage, "transaction_type", "left")
        .fillna({"is_known": False, "n_transactions": 0, "n_users": 0})
        .select(*rule_stats.columns, "is_known", "n_transactions", "n_users")
    )
