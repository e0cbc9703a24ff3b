"""Tests for table storage: overwrites, upserts, compaction and recovery from failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cabinreel.runtime.lineage import CHECKPOINT_SETTING, get_shared_dir, written_copy
from cabinreel.sources.keyed_tables import AppendTable, CounterTable, UpsertTable
from cabinreel.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assert_tables_equal,
    final_plan,
    create_df,
    settings,
)

SCHEMA = "key int, value bigint"


def test_publish_overwrites_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", spark.range(5, 6))
    assert_rows(warehouse.read("numbers"), [(5,)])


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.publish(
            "numbers", spark.range(0, 3, 1, 1).selectExpr("1 div (2 - id) AS id")
        )
    assert_rows(warehouse.read("numbers"), [(0,)])
    assert_rows(warehouse.publish("numbers", spark.range(7, 8)), [(7,)])


def test_publish_reuses_only_committed_tables_of_same_edition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), edition="may")
    warehouse.publish("numbers", spark.range(1))
    assert_rows(warehouse.publish("numbers", spark.range(5, 6)), [(0,)])
    Path(warehouse.location("numbers").removeprefix("file:"), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    assert_rows(warehouse.publish("numbers", spark.range(5, 6)), [(5,)])
    june_warehouse = Warehouse(spark, str(tmp_path), edition="june")
    assert_rows(june_warehouse.publish("numbers", spark.range(6, 7)), [(6,)])


def test_upserts_replace_all_rows_of_a_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], batches_per_snapshot=2)
    assert table.last_batch() is None and table.read().isEmpty()
    initial_load = [(1, 0), (1, 1), (2, 0), (9, 0)]
    batches = {0: initial_load, 2: [(1, 2)], 3: [], 5: [(3, 5)], 8: [(2, 8)] * 2}
    for batch_no, rows in batches.items():
        table.commit(create_df(spark, SCHEMA, rows), batch_no)
        table.commit(create_df(spark, SCHEMA, [(9, -1)]), batch_no)
    assert list(tmp_path.glob("*snapshot*")) and table.last_batch() == 8
    assert_rows(table.read(), [(1, 2), (2, 8), (2, 8), (3, 5), (9, 0)])
    lookup_keys = create_df(spark, "key int", [(1,), (2,)])
    assert_rows(table.read_keys(lookup_keys), [(1, 2), (2, 8), (2, 8)])
    assert_rows(table.read_keys(lookup_keys, as_of=1), [(1, 0), (1, 1), (2, 0)])
    assert_rows(table.read_batches(2, 5), [(1, 2), (3, 5)])


def test_key_lookup_avoids_snapshot_shuffle_and_prunes_buckets(
    strained_spark, tmp_path
):
    table = UpsertTable(strained_spark, str(tmp_path / "it's 100%"), SCHEMA, ["key"])
    df = strained_spark.range(3_500_000).selectExpr(
        "int(id) AS key", "xxhash64(id) AS value"
    )
    table.commit(df, 0)
    for num_keys in (300, 1):
        expected = df.filter(f"key < {num_keys}")
        actual = table.read_keys(expected.select("key"))
        assert_tables_equal(actual, expected)
        plan = final_plan(actual)
        assert (
            "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
        )
        assert ("file_name" in plan) == (num_keys == 1)
    assert not [
        entry
        for entry in strained_spark.catalog.listTables()
        if "cabinreel" in entry.name
    ]


def test_counter_table_commits_are_idempotent(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), SCHEMA, ["key"], batches_per_snapshot=1)
    for batch_no in (0, 1, 1, 2, 0, 3):
        table.commit(create_df(spark, SCHEMA, [(-1, 10), (batch_no, 1)]), batch_no)
    assert_rows(table.read(), [(-1, 40), (0, 1), (1, 1), (2, 1), (3, 1)])


def test_append_table_commits_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_no in (0, 0, 1):
        table.commit(create_df(spark, SCHEMA, [(1, 1)]), batch_no)
    assert_rows(table.read(), [(1, 1), (1, 1)])


def test_intermediate_tables_are_written_to_configured_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get(CHECKPOINT_SETTING, shared_dir).rstrip("/")
    files = written_copy(spark.range(3)).inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_success_marker_is_written_even_when_disabled_in_config(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        Warehouse(spark, str(tmp_path)).publish("numbers", spark.range(1))
    assert_rows(Warehouse(spark, str(tmp_path)).read("numbers"), [(0,)])
