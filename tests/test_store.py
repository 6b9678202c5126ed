"""Tests for versioned tables and the checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortkit.session import session_settings
from cohortkit.sources.key_sets import KeySet
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.store import (
    AppendOnlyTable,
    UpsertTable,
    SnapshotTable,
    VersionStore,
)
from cohortkit.sources.workspace import materialize, get_checkpoint_dir
from tests.comparing import sort_rows, collect_sorted_rows

SCHEMA = "key string, value int"


def make_failing_df(spark):
    return spark.range(5).selectExpr(
        "'a' AS key", "int(raise_error('stopped')) AS value"
    )


def test_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.write(create_literal_df(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    table.write(
        snapshot_df.selectExpr("key", "value + 1 AS value"), partition_by=["key"]
    )
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert [Path(version_dir).name for version_dir in table.versions.superseded()] == [
        "v00000001-full"
    ]


@pytest.mark.parametrize("method", [UpsertTable.write, UpsertTable.upsert])
def test_failed_write_preserves_previous_version(spark, tmp_path, method):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    method(table, create_literal_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        method(table, make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    method(table, create_literal_df(spark, [("a", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(KeyboardInterrupt), table.versions.publish() as version_dir:
        create_literal_df(spark, [("a", 1)], SCHEMA).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        VersionStore(spark, str(tmp_path)).current()


def test_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for _ in range(2):
        table.write(create_literal_df(spark, [("a", 1)], SCHEMA))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)
    expected = {}
    for i in range(8):
        keys = rng.sample([None, "", "a", "b", "c"], i % 4)
        updates = {key: rng.choice([None, i, -i]) for key in keys}
        table.upsert(create_literal_df(spark, updates.items(), SCHEMA))
        expected |= updates
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
        assert len(table.versions.live()) <= 3


def test_merge_writes_only_affected_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(create_literal_df(spark, [("a", 5), ("b", 5), (None, 5)], SCHEMA))
    updates_df = create_literal_df(
        spark, [("a", 1), ("a", 9), (None, 1), ("c", 1)], SCHEMA
    )
    table.merge(
        updates_df, lambda df: df.groupBy("key").max("value").toDF("key", "value")
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 5),
        ("a", 9),
        ("b", 5),
        ("c", 1),
    ]
    assert spark.read.parquet(table.versions.live()[-1]).count() == 3


def make_range_df(spark, start, stop, value=0):
    return spark.range(start, stop).selectExpr(
        "lpad(id, 6, '0') AS key", f"{value} AS value"
    )


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_lookup_prunes_files_and_reads_do_not_shuffle_base_version(
    spark, tmp_path, no_broadcast
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(make_range_df(spark, 0, 80_000).repartitionByRange(8, "key"))
    table.upsert(make_range_df(spark, 5, 10, value=1))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(KeySet.of(make_range_df(spark, 0, 10), ["key"]))
        assert [value for _, value in sorted(matched_df.collect())] == [0] * 5 + [1] * 5
        assert shuffled_rows(matched_df._jdf.queryExecution().executedPlan()) < 100
        assert sum("-full/" in file for file in matched_df.inputFiles()) == 1

        full_df = table.read()
        assert sum(value + 1 for _, value in full_df.collect()) == 80_005
        assert shuffled_rows(full_df._jdf.queryExecution().executedPlan()) < 100


def test_small_upserts_are_compacted_without_rewriting_base_version(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    table.write(make_range_df(spark, 0, 80_000))
    for i in range(3):
        table.upsert(make_range_df(spark, i, 4, value=i + 1))
    live_versions = [Path(version_dir).name for version_dir in table.versions.live()]
    assert live_versions == ["v00000001-full", "v00000006-since00000002"]
    assert len(table.versions.superseded()) == 4
    assert [
        value for _, value in collect_sorted_rows(table.read().where("value > 0"))
    ] == [1, 2, 3, 3]


def test_append_only_table_keeps_first_row_per_key(spark, tmp_path, no_broadcast):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_literal_df(spark, [("a", 1), ("a", 1), (None, 1)], SCHEMA))
    table.upsert(
        create_literal_df(spark, [("a", 2), ("b", 2), ("b", 2), (None, 2)], SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]


def test_append_shuffles_only_candidate_duplicates(
    spark, tmp_path, no_broadcast, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_range_df(spark, 0, 20_000))
    captured_dfs = []
    monkeypatch.setattr(UpsertTable, "upsert", lambda _, df: captured_dfs.append(df))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.upsert(
            make_range_df(spark, 19_990, 40_000).union(
                make_range_df(spark, 30_000, 30_010)
            )
        )
        (appended_df,) = captured_dfs
        assert sorted(int(key) for key, _ in appended_df.collect()) == list(
            range(20_000, 40_000)
        )
        assert shuffled_rows(appended_df._jdf.queryExecution().executedPlan()) < 100


def test_append_deduplicates_by_key_when_trait_columns_match(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"], traits=["value"])
    first_batch = [("a", 1), ("a", 1), ("b", 1), ("c", 2), (None, None)]
    second_batch = [
        ("b", 1),
        ("d", 2),
        ("e", 3),
        ("f", None),
        ("f", None),
        (None, None),
    ]
    for batch in (first_batch, second_batch, second_batch):
        table.upsert(create_literal_df(spark, batch, SCHEMA))
    assert collect_sorted_rows(table.read()) == sort_rows({*first_batch, *second_batch})


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def make_stub_session(master, **settings):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:/x/"})
        )
        == "hdfs:/x"
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))
