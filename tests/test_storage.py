"""Test scratch storage, output publishing and incrementally loaded tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from limnostar.operators.shaping import create_literal_df
from limnostar.schemas import schema_of
from limnostar.sources import incremental
from limnostar.sources.filesystem import exists
from limnostar.sources.incremental import AppendTable, SnapshotTable, UpsertTable
from limnostar.sources.outputs import SUPERSEDED_FOLDER, publishing, write_table
from limnostar.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.support import (
    get_executed_plan,
    crash_on_nth_call,
    read_parquet_rows,
    collect_tuples,
)

KEY_VALUE_SCHEMA = schema_of(key="string", value="long")


def pairs(spark, *rows):
    return create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = materialize(spark.range(3)).inputFiles()
        assert all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_overwritten_table_is_archived(spark, output):
    write_table(pairs(spark, ("old", 1)), output, "pairs")
    assert collect_tuples(write_table(pairs(spark, ("new", 2)), output, "pairs")) == [
        ("new", 2)
    ]
    (archive_folder,) = Path(output, SUPERSEDED_FOLDER).iterdir()
    assert read_parquet_rows(archive_folder, "pairs") == [{"key": "old", "value": 1}]


def test_failed_write_publishes_nothing(spark, output):
    write_table(pairs(spark, ("old", 1)), output, "pairs")
    with pytest.raises(InterruptedError), publishing(spark, output) as staging:
        pairs(spark, ("new", 2)).write.parquet(f"{staging}/pairs.parquet")
        raise InterruptedError
    assert [path.name for path in Path(output).iterdir()] == ["pairs.parquet"]
    assert read_parquet_rows(output, "pairs") == [{"key": "old", "value": 1}]


def test_append_is_idempotent_per_load(spark, output):
    table = AppendTable(spark, output, "pairs", KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for load_name, value in (("first", 1), ("second", 2), ("first", 3)):
        table.append(load_name, pairs(spark, (load_name, value)))
    table.initialize(pairs(spark, ("late", 4)))
    flagged_rows = collect_tuples(table.read_marking("second"))
    assert sorted(flagged_rows) == [("first", 1, False), ("second", 2, True)]
    assert len(read_parquet_rows(output, "pairs")) == 2


def test_load_listing_is_refreshed_only_after_another_writer_appends(spark, output):
    writer, other_writer = (
        AppendTable(spark, output, "pairs", KEY_VALUE_SCHEMA) for _ in range(2)
    )
    writer.append("first", pairs(spark, ("a", 1)))
    with crash_on_nth_call(incremental, "list_names"):
        writer.append("second", pairs(spark, ("b", 2)))
        writer.append("first", pairs(spark, ("again", 0)))
    other_writer.append("third", pairs(spark, ("c", 3)))
    writer.append("third", pairs(spark, ("again", 0)))
    writer.append("fourth", pairs(spark, ("d", 4)))
    assert sorted(collect_tuples(other_writer.read())) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert other_writer.last_id("value") == 4


def test_last_id_skips_empty_loads(spark, output):
    table = AppendTable(spark, output, "pairs", KEY_VALUE_SCHEMA)
    assert table.last_id("value") == 0
    table.append("filled", pairs(spark, ("a", -7), ("b", -9)))
    table.append("empty", pairs(spark, ("c", 1)).limit(0))
    assert table.last_id("value") == -7


def test_append_rejects_path_traversal_in_load_name(spark, output):
    with pytest.raises(ValueError, match="load name"):
        AppendTable(spark, output, "pairs", KEY_VALUE_SCHEMA).append(
            "../other", pairs(spark, ("a", 1))
        )


def test_append_rejects_existing_non_incremental_table(spark, output):
    write_table(pairs(spark, ("a", 1)), output, "pairs")
    with pytest.raises(ValueError, match="not kept in loads"):
        AppendTable(spark, output, "pairs", KEY_VALUE_SCHEMA).append(
            "next", pairs(spark, ("b", 2))
        )


def test_replayed_snapshot_does_not_overwrite_newer_snapshot(spark, output):
    table = SnapshotTable(spark, output, "pairs", KEY_VALUE_SCHEMA)
    for load_name in ("first", "second", "first"):
        table.replace(load_name, pairs(spark, (load_name, 0)))
    assert collect_tuples(table.read()) == [("second", 0)]


def test_upserts_keep_latest_row_per_key_and_bound_read_amplification(
    spark, output, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "LOADS_PER_SNAPSHOT", 3)
    table = UpsertTable(spark, output, "pairs", KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for index, key in enumerate([None, "a", "a", "b", None, "c", "a"]):
        table.upsert(f"load-{index}", pairs(spark, (key, index)))
        expected[key] = index
        assert sorted(collect_tuples(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_single_upsert_load_is_read_without_aggregation(spark, output):
    table = UpsertTable(spark, output, "pairs", KEY_VALUE_SCHEMA, ["key"])
    table.initialize(pairs(spark, (None, 1), ("a", 1)))
    table.upsert("next", pairs(spark, (None, 2), ("b", 2)))
    assert "Aggregate" not in get_executed_plan(table.read())
    assert sorted(collect_tuples(table.read()), key=repr) == [
        ("a", 1),
        ("b", 2),
        (None, 2),
    ]
