"""Test data builders. All rows and corrupted values here are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstuse.sources.tables import SCHEMAS


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple | dict], ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, keeping timestamps timezone-aware."""
    return rows.toArrow().to_pylist()


def local(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def read_source_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def write_tables(data_dir: str, output_dir: Path, **overrides: list[dict]) -> str:
    """Copy the source tables to ``output_dir``, replacing the rows of those in ``overrides``."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


EDGE_CASE_TEXT = [
    "",
    " ",
    "NA",
    "NULL",
    "\\N",
    '"',
    "a,b",
    "a\\",
    "a\r\nb",
    "a\rb",
    "#a",
    " ñ\t",
    "😀",
]
_EDGE_CASE_SCORES = [None, math.nan, math.inf, -0.2, 1.5, 0.0, 1.0, 0.07, 0.3]
_EDGE_CASE_STATES = [
    None,
    "",
    "ＪＡＬＩＳＣＯ",
    "nuevo\u00a0león",
    "baja\tcalifornia",
    "ja",
    " JA",
    "㎝",
]
_EDGE_CASE_DATES = [
    "2025-02-30",
    "2025-2-3",
    " 2025-11-01",
    "2025-11-01\n",
    "2024-02-29",
    "",
]
_EDGE_CASE_TIMESTAMPS = [
    "2025-11-01 24:00:00",
    "2025-11-01T10:00:00",
    "2025-11-01 23:59:59+05:30",
    "",
]

_EDGE_CASE_VALUES = {
    "dim_user": {
        "created_account_date": [
            None,
            utc("2025-01-01 05:59:59"),
            utc("2025-10-22 05:59:59"),
        ],
        "channel_user_identifier": [None, 404],
        "phone_confirmation_date": [datetime(2022, 4, 3, 2, 30), datetime(2025, 1, 1)],
    },
    "fact_transaction": {
        "transaction_identifier": [1, 2],
        "user_identifier": [None, "stranger"],
        "transaction_date": [
            None,
            utc("2025-11-22 05:59:59"),
            utc("2025-11-22 06:00:00"),
        ],
        "transaction_amount": [None, -1, 2**62],
    },
    "labelled_signups": {
        "label_activated_30d": [None, 2, -1],
        "signup_ts": [utc("2024-07-01 00:00:00"), utc("2024-12-31 05:00:00")],
        "state_name": _EDGE_CASE_STATES,
        "channel_detail": [None, "", "None"],
        "birth_date": [None, date(1800, 1, 1), date(2030, 1, 1)],
        "card_linked_date": [date(2024, 7, 1)],
        "has_loyalty": [None],
    },
    "scoring_batch": {
        "agent_note": EDGE_CASE_TEXT,
        "user_id": [None, *EDGE_CASE_TEXT],
        "state_name": EDGE_CASE_TEXT,
        "birth_date": _EDGE_CASE_DATES,
        "signup_ts": _EDGE_CASE_TIMESTAMPS,
        "has_loyalty": ["01", "1 ", "true"],
    },
    "score_log": {
        **dict.fromkeys(
            ["score_w30", "score_spei", "p_w0", "p_w30"], _EDGE_CASE_SCORES
        ),
        "label_activated_30d": [None, 2],
        "signup_date": [None],
        "user_id": ["", "a,b"],
        "channel_detail": [None, "", "None"],
        "run_id": ["007", "a/b c"],
    },
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> None:
    """Write shuffled source tables with edge-case values, duplicate IDs and skewed scores."""
    rng, tables = random.Random(7), {}
    for name, columns in _EDGE_CASE_VALUES.items():
        rows = tables[name] = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        rng.shuffle(rows)
        for column, values in columns.items():
            for row in rng.sample(rows, len(rows) // 25):
                row[column] = rng.choice(values)
    ledger = tables["fact_transaction"]
    score_log = tables["score_log"]
    for row in rng.sample(ledger, len(ledger) // 10):
        row["transaction_identifier"] = rng.choice(ledger)["transaction_identifier"]
    for row in rng.sample(score_log, len(score_log) // 3):
        row["score_w30"] = 0.875
    score_log[0] |= {
        "artifact_version": "single",
        "score_w30": 0.5,
        "label_activated_30d": 0,
    }
    write_tables(data_dir, output_dir, **tables)
