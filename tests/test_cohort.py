"""Tests for the cohort tables that are updated incrementally from ledger batches."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from firstuse.cohort.refresh import DailyTotalsTable, LabelTable, TransactionJournal
from firstuse.config import CohortConfig
from firstuse.sources.tables import SCHEMAS, Tables
from firstuse.streaming.deliveries import read_source_stream
from firstuse.streaming.ledger import start_ledger_merge
from tests.builders import make_dataframe, utc, write_tables
from tests.compare import assert_same_rows

CONFIG = CohortConfig(today=date(2025, 11, 21))
CARD, SPEI, FEE = 1, 2, 3


def make_transaction(
    tx_id, user_id, timestamp, cents=100, kind=CARD, is_reversed=None
) -> dict:
    return {
        "transaction_identifier": tx_id,
        "user_identifier": user_id,
        "transaction_date": utc(f"2025-{timestamp}"),
        "transaction_type_identifier": kind,
        "transaction_amount": cents,
        "is_reversed_flag": is_reversed,
        "loaded_at": utc("2025-11-01 00:00"),
    }


LOADS = [
    [
        make_transaction(1, "ana", "03-01 06:00", 250, SPEI),
        make_transaction(2, "ana", "03-02 05:59", None),
        make_transaction(3, "ana", "03-31 05:59"),
        make_transaction(4, "ana", "03-31 06:00"),
        make_transaction(5, "ana", "03-05 12:00", kind=FEE),
        make_transaction(6, "cai", "03-20 12:00", 900),
    ],
    [
        make_transaction(1, "ana", "02-01 06:00", is_reversed=True),
        make_transaction(3, "stranger", "01-15 12:00"),
        make_transaction(6, "ben", "02-27 12:00", None),
    ],
    [
        make_transaction(6, "cai", "03-19 12:00"),
        make_transaction(3, "ana", "03-31 05:59", 40),
    ],
]
LEDGER = [row for batch in LOADS for row in batch]

LABELS = [
    ("ana", date(2025, 3, 1), 3, 2.9, 1, 0, date(2025, 3, 31)),
    ("ben", None, 0, None, 0, 0, date(2025, 2, 27)),
    ("cai", None, 0, None, 0, 0, None),
]
TOTALS = [
    (date(2025, 2, 27), "CARD_PURCHASE", 1, None, 0),
    (date(2025, 3, 1), "CARD_PURCHASE", 1, None, 1),
    (date(2025, 3, 1), "SPEI_CASH_IN", 1, 2.5, 1),
    (date(2025, 3, 30), "CARD_PURCHASE", 1, 0.4, 1),
    (date(2025, 3, 31), "CARD_PURCHASE", 1, 1.0, 0),
]


@pytest.fixture(scope="module")
def wallet(spark, tiny_dir, tmp_path_factory) -> Tables:
    signup = {"created_account_date": utc("2025-03-01 18:00")}
    confirmations = {
        "phone_confirmation_date": datetime(2025, 3, 1, 11, 59),
        "email_confirmation_date": datetime(2025, 3, 8, 12, 0),
    }
    transaction_types = {
        CARD: "CARD_PURCHASE",
        SPEI: "SPEI_CASH_IN",
        FEE: "MONTHLY_FEE",
    }
    tables_dir = write_tables(
        tiny_dir,
        tmp_path_factory.mktemp("wallet"),
        dim_user=[
            {"user_identifier": "ana", **signup, **confirmations},
            {"user_identifier": "ben", **signup},
            {"user_identifier": "cai", **signup},
            {
                "user_identifier": "too new",
                "created_account_date": utc("2025-10-22 06:00"),
            },
        ],
        dim_transaction_type=[
            {"transaction_type_identifier": type_id, "transaction_type": name}
            for type_id, name in transaction_types.items()
        ],
        loyalty_users=[
            {"user_id": "ana", "account_id": account_id}
            for account_id in (9, 7, 7, None)
        ],
        fact_transaction=LEDGER,
    )
    return Tables(spark, tables_dir)


def make_ledger(spark, rows):
    return make_dataframe(spark, rows, SCHEMAS["fact_transaction"])


@pytest.mark.parametrize("loads", [LOADS, LOADS[::-1]], ids=["in order", "backwards"])
def test_labels_match_full_rebuild_when_resent_transaction_changes_user(
    spark, wallet, tmp_path, loads
):
    labels = LabelTable(wallet, CONFIG, str(tmp_path))
    for batch_id, rows in enumerate(loads):
        labels.merge(make_ledger(spark, rows), batch_id)
    assert_same_rows(labels.read().collect(), LABELS)


def test_merge_is_idempotent_and_recovers_from_interrupted_batch(
    spark, wallet, tmp_path
):
    totals = DailyTotalsTable(wallet, CONFIG, str(tmp_path))
    totals.merge(make_ledger(spark, LOADS[0]), 0)
    totals.merge(make_ledger(spark, LOADS[0]), 0)
    TransactionJournal(wallet, CONFIG, f"{tmp_path}/journal").record(
        make_ledger(spark, LOADS[1]), 1
    )
    totals.merge(make_ledger(spark, LEDGER), 5)
    assert_same_rows(totals.read().collect(), TOTALS)
    with pytest.raises(ValueError, match="older"):
        totals.merge(make_ledger(spark, LOADS[2]), 3)


def test_ledger_stream_resumes_after_losing_its_last_commit(spark, wallet, tmp_path):
    input_dir = str(tmp_path / "inbox")
    totals = DailyTotalsTable(wallet, CONFIG, str(tmp_path / "totals"))
    make_ledger(spark, LOADS[0]).write.parquet(input_dir)
    start_ledger_merge(
        read_source_stream(spark, input_dir, "fact_transaction"), totals
    ).awaitTermination()
    for commit_file in (tmp_path / "totals/progress/commits").iterdir():
        commit_file.unlink()
    make_ledger(spark, LOADS[1] + LOADS[2]).write.mode("append").parquet(input_dir)
    start_ledger_merge(
        read_source_stream(spark, input_dir, "fact_transaction"), totals
    ).awaitTermination()
    assert_same_rows(totals.read().collect(), TOTALS)
