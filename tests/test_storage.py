"""Tests for scratch tables and incrementally written batch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from tests.rows import to_sorted_tuples
from tillsift.runtime import paths
from tillsift.runtime.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillsift.runtime.session import preferring
from tillsift.schemas import layout
from tillsift.sources.batches import SNAPSHOT_INTERVAL, AppendOnlyTable, UpsertTable
from tillsift.sources.history import CompactedHistory

KEY_VALUE_SCHEMA = layout(key=StringType(), value=LongType())


@pytest.fixture
def pairs(tables):
    return lambda *rows: tables.of(
        KEY_VALUE_SCHEMA, [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows]
    )


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_cluster_session({}))


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    outer_df = materialize(spark.range(3), "outside")
    with pytest.raises(InterruptedError), scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "inside").inputFiles()
        assert all(
            paths.paths_overlap(spark, get_checkpoint_folder(spark), file)
            for file in scoped_files
        )
        raise InterruptedError
    assert scoped_files and not any(paths.exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3


def test_preferred_settings_are_temporary_and_do_not_override_caller_config(
    spark, configure
):
    configure("chosen", "caller")
    with preferring(spark, {"chosen": "step", "open": "step"}):
        assert (spark.conf.get("chosen"), spark.conf.get("open")) == ("caller", "step")
    assert spark.conf.get("open", None) is None


def test_write_skips_committed_batch_and_rewrites_incomplete_batch(
    spark, pairs, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1):
        table.write(pairs(("first", batch_id)), batch_id)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [("first", 0)]
    for batch_id in (0, 1):
        table.write(pairs(("again", batch_id)), batch_id)
    assert to_sorted_tuples(table.read()) == [("again", 1), ("first", 0)]
    assert to_sorted_tuples(table.read(before=1)) == [("first", 0)]


def test_upsert_table_keeps_latest_row_per_key_across_snapshot(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.write(pairs(("a", 1), ("b", 1), (None, 1)), 0)
    table.write(pairs(("a", 2), (None, 2)), 1)
    table.write(pairs(("c", 3)), SNAPSHOT_INTERVAL)
    table.write(pairs(("c", 4)), SNAPSHOT_INTERVAL + 1)
    assert to_sorted_tuples(table.read()) == [(None, 2), ("a", 2), ("b", 1), ("c", 4)]
    assert to_sorted_tuples(
        table.read(before=1, among=pairs(("a", 0)).select("key"))
    ) == [("a", 1)]
    scanned_partitions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_partitions == {
        f"batch_id={SNAPSHOT_INTERVAL}",
        f"batch_id={SNAPSHOT_INTERVAL + 1}",
    }


def test_history_compaction_limits_files_read(spark, pairs, tmp_path, capsys):
    history = CompactedHistory(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        col("value") % 2,
        lambda df: df.distinct(),
    )
    for batch_id in range(35):
        history.add(pairs(("own", batch_id), ("shared", 1)), batch_id)
    for before, n_files in ((3, 3), (4, 1), (32, 2), (35, 5)):
        odd_values_df = history.look_back(before, spark.range(1, 2))
        assert len(odd_values_df.inputFiles()) == n_files
        assert to_sorted_tuples(odd_values_df) == [
            *(("own", n) for n in range(1, before, 2)),
            *[("shared", 1)] * n_files,
        ]
    odd_values_df.explain()
    assert "EqualTo(shelf,1)" in capsys.readouterr().out
    assert history.look_back(35, spark.range(0)).isEmpty()
