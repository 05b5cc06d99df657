"""Tests for sources, sinks and stored tables. The edge-case strings are synthetic."""

import json
from dataclasses import asdict
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firstuse.cohort.refresh import DailyTotalsTable
from firstuse.config import BoostingConfig, TrainingConfig
from firstuse.plans import cohort_sql, publishing_sql
from firstuse.plans.inputs import COHORT
from firstuse.predictions.current import CurrentScores
from firstuse.sources import files
from firstuse.sources.batches import BatchSource, MissingColumnsError
from firstuse.sources.csv_files import csv_writer
from firstuse.sources.files import record_or_validate_settings, resumable_table
from firstuse.sources.incremental import IncrementalTable
from firstuse.sources.scratch import checkpoint_root, materialise, scratch_folder
from firstuse.sources.sinks import publish_runs, read_runs, write_table
from firstuse.sources.tables import Tables
from firstuse.streaming.deliveries import read_source_stream
from firstuse.streaming.scores import health_table, monitor_scores
from tests.builders import EDGE_CASE_TEXT, make_dataframe, utc
from tests.compare import assert_matches_sql, assert_same_rows


def test_csv_parquet_and_table_sources_return_same_batch(spark, awkward_dir, tmp_path):
    path = Tables(spark, awkward_dir).path("scoring_batch")
    batch_df = spark.read.parquet(path)
    batch_df.createOrReplaceTempView("delivered")
    csv_writer(batch_df.select(*reversed(batch_df.columns))).save(str(tmp_path))
    expected_df = BatchSource(path).ingest(spark)
    for source in (
        BatchSource("delivered", "table"),
        BatchSource(str(tmp_path), "csv"),
    ):
        ingested_df = source.ingest(spark).select(*expected_df.columns)
        assert_same_rows(ingested_df.collect(), expected_df.collect())


def test_batch_source_validates_format_and_columns(spark, tables):
    with pytest.raises(ValueError, match="unsupported format"):
        BatchSource("anywhere", "pickle")
    tables["scoring_batch"].drop("gender", "birth_date").createOrReplaceTempView(
        "incomplete"
    )
    with pytest.raises(MissingColumnsError, match="gender, birth_date"):
        BatchSource("incomplete", "table").read(spark)


def test_batch_source_applies_filter_and_limit(spark, tables):
    path = tables.path("labelled_signups")
    filtered_df = BatchSource(path, condition="gender = 'male'", limit=7).read(spark)
    assert [row.gender for row in filtered_df.collect()] == ["male"] * 7
    assert (
        BatchSource(path, condition="signup_date < DATE '1990-01-01'")
        .read(spark)
        .isEmpty()
    )


def test_republishing_run_overwrites_only_that_run(spark, tmp_path):
    schema = "run_id string, note string, score double, at timestamp"
    timestamp = utc("2025-04-05 13:30:00.000001")
    notes = [
        None,
        *EDGE_CASE_TEXT,
        *map("".join, product('a",\\\r\n \0\ufeff', repeat=3)),
    ]
    unchanged_rows = [("", note, 0.1 + 0.2, timestamp) for note in notes]
    rerun_df = make_dataframe(spark, [("007", "new", None, None)], schema)
    publish_runs(
        make_dataframe(spark, [*unchanged_rows, ("007", "old", 1.0, None)], schema),
        str(tmp_path),
    )
    publish_runs(rerun_df, str(tmp_path))
    expected_df = make_dataframe(spark, unchanged_rows, schema).union(rerun_df)
    assert_same_rows(
        read_runs(spark, str(tmp_path), rerun_df.schema).collect(),
        expected_df.collect(),
    )


def test_table_write_modes(spark, tmp_path):
    df = make_dataframe(spark, [(1, "a")], "id int, name string")
    write_table(df.limit(0), "history", location=str(tmp_path))
    write_table(df, "history", "fail_if_not_empty")
    write_table(df.select("name", "id"), "history")
    assert spark.table("history").collect() == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError, match="not empty"):
        write_table(df, "history", "fail_if_not_empty")
    with pytest.raises(ValueError, match="do not match table history: id"):
        write_table(df.withColumn("id", F.col("id").cast("string")), "history")
    write_table(df, "history", "replace", str(tmp_path))
    assert spark.table("history").collect() == [(1, "a")]


def test_incremental_table_handles_compaction_and_incomplete_loads(spark, tmp_path):
    schema = "id int, value string"
    table = IncrementalTable(spark, str(tmp_path), schema, ("id",), fan_in=2)
    assert table.read().isEmpty()
    for load_id, rows in enumerate(
        [[(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(1, "lost")]]
    ):
        table.write(load_id, make_dataframe(spark, rows, schema))
    (tmp_path / "manifest-0.json").write_text("")
    assert dict(table.read().collect()) == {1: "a", 2: None, 3: "c"}
    table.write(3, make_dataframe(spark, [(3, "d")], schema))
    assert dict(table.read().collect()) == {1: "a", 2: None, 3: "d"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "a"}
    assert sorted(table.written_after(1).collect()) == [(3, "c"), (3, "d")]
    assert not any("load-" in path for path in table.read().inputFiles())


def test_lookup_prunes_files_by_key_range(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), "id string", ("id",), fan_in=2, rows_per_file=10
    )
    for load_id in (0, 1):
        table.write(
            load_id,
            make_dataframe(
                spark, [(f"é{n:03}",) for n in range(load_id, 200, 2)], "id string"
            ),
        )
    lookup_keys = ["a", "é000", "é009", "é0195", "é055", "é199", "ü", None]
    candidates_df = table.versions_near(
        make_dataframe(spark, [(key,) for key in lookup_keys], "id string")
    )
    assert {row.id for row in candidates_df.collect()} >= {
        "é000",
        "é009",
        "é055",
        "é199",
    }
    assert (len(candidates_df.inputFiles()), len(table.read().inputFiles())) == (3, 20)


def test_incremental_loads_match_full_rebuild_with_bounded_io(
    spark, tiny_dir, tmp_path, monkeypatch
):
    locate_calls = []
    folder_counts = []
    original_locate = files._locate
    original_scan = IncrementalTable._scan
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: locate_calls[-1].append(args) or original_locate(*args),
    )
    monkeypatch.setattr(
        IncrementalTable,
        "_scan",
        lambda self, parts: folder_counts.append(len(parts))
        or original_scan(self, parts),
    )
    tables = Tables(spark, tiny_dir)
    totals = DailyTotalsTable(tables, COHORT, str(tmp_path))
    load_id_col = F.ntile(50).over(Window.orderBy("loaded_at")) - 1
    transactions_df = materialise(
        tables["fact_transaction"].withColumn("load", load_id_col)
    )
    for load_id in range(50):
        locate_calls.append([])
        totals.merge(transactions_df.filter(F.col("load") == load_id), load_id)
    assert (
        max(map(len, locate_calls[25:])) <= max(map(len, locate_calls[:5])) + 5
        and max(folder_counts) <= 8
    )
    assert_matches_sql(totals.read(), cohort_sql.STREAM_DAILY_ACTIVITY, tiny_dir)


def test_current_scores_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    log_df = Tables(spark, awkward_dir)["score_log"]
    current_scores = CurrentScores(spark, str(tmp_path))
    is_recent = F.col("scored_at_utc") >= utc("2025-06-01 00:00")
    for batch_df in (log_df.filter(is_recent), log_df.filter(~is_recent), log_df):
        current_scores.merge(batch_df)
    assert_matches_sql(
        current_scores.read(), publishing_sql.CURRENT_SCORE_UPSERT, awkward_dir
    )


def test_score_monitor_recovers_from_missing_checkpoint_commit(spark, tables, tmp_path):
    log_df = tables["score_log"]
    input_dir = str(tmp_path / "inbox")
    monitor_dir = tmp_path / "monitor"
    log_df.filter("gender = 'male'").write.parquet(input_dir)
    monitor_scores(
        read_source_stream(spark, input_dir, "score_log"), str(monitor_dir)
    ).awaitTermination()
    for commit_file in (monitor_dir / "progress/commits").iterdir():
        commit_file.unlink()
    log_df.filter("gender IS DISTINCT FROM 'male'").write.mode("append").parquet(
        input_dir
    )
    monitor_scores(
        read_source_stream(spark, input_dir, "score_log"), str(monitor_dir)
    ).awaitTermination()
    metrics_df = health_table(spark, str(monitor_dir)).read()
    assert_matches_sql(metrics_df, publishing_sql.STREAM_SCORE_MONITOR, tables.folder)


def test_completed_stages_are_reused_only_when_settings_match(spark, tmp_path):
    for row_count in (3, 5):
        record_or_validate_settings(spark, str(tmp_path), {"days": (1, 2)})
        stage_df = resumable_table(
            spark, f"{tmp_path}/stage", lambda n=row_count: spark.range(n)
        )
        assert stage_df.count() == 3
    with pytest.raises(ValueError, match="other settings"):
        record_or_validate_settings(spark, str(tmp_path), {"days": (1, 3)})


def test_checkpoint_dir_is_used_for_scratch_and_required_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "anything")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_training_config_round_trips_through_json():
    config = TrainingConfig(folds=3, boosting=BoostingConfig(max_depth=7))
    assert TrainingConfig.from_dict(json.loads(json.dumps(asdict(config)))) == config
    assert TrainingConfig.from_dict({}) == TrainingConfig()
