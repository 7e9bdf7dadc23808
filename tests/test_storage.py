"""Tests for stored tables: which rows a write replaces or preserves, and the state after an interrupted write."""

from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, get_final_plan, rows_on_disk
from tests.support.frames import create_df
from tests.support.stops import stopped_before_commit
from tillhouse import DateWindow, Layout, StoredTable
from tillhouse.errors import InvalidBatchError, ConcurrentWriteError
from tillhouse.maintenance.tables import recluster, reload_subset
from tillhouse.operators.picks import first_per_key
from tillhouse.storage.changes import ChangeLog
from tillhouse.storage.scratch import (
    MaterializationScope,
    materialize,
    get_checkpoint_dir,
)

SCHEMA = "src string, day date, id int"
EC_ROWS = [
    ("EC", date(2021, month, day), month * 100 + day)
    for month in (1, 2, 3, 4)
    for day in (10, 20)
]
UNTOUCHED = [("EC", None, 0), ("PE", date(2021, 2, 10), 1)]
WINDOW = DateWindow(date(2021, 1, 20), date(2021, 3, 10))
OUTSIDE_WINDOW = [row for row in EC_ROWS if not WINDOW.start <= row[1] <= WINDOW.end]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/sales", Layout(("src",), "day"))
    stored_table.overwrite(create_df(spark, SCHEMA, EC_ROWS + UNTOUCHED))
    return stored_table


def list_table_files(table: StoredTable) -> set[Path]:
    return set(Path(table.path).rglob("*"))


def test_replace_affects_only_window_and_is_idempotent(spark, table):
    new_rows = [("EC", WINDOW.end, 7), ("EC", WINDOW.end, 7)]
    for _ in range(2):
        assert (
            table.replace(create_df(spark, SCHEMA, new_rows), {"src": "EC"}, WINDOW)
            == 2
        )
        assert_rows(table.read(), OUTSIDE_WINDOW + UNTOUCHED + new_rows)
    assert_rows(table.read({"src": "EC"}, WINDOW), new_rows)


def test_replace_does_not_rewrite_unaffected_partitions(spark, table):
    partitions_before = set(table.version().folders)
    table.replace(create_df(spark, SCHEMA, []), {"src": "EC"}, WINDOW)
    assert len(partitions_before & set(table.version().folders)) == 3
    assert rows_on_disk(table.path) == table.read().count() == 6
    assert table.superseded() == []


def test_stale_directories_from_previous_and_interrupted_runs_are_listed_but_not_deleted(
    spark, table
):
    with stopped_before_commit("sales"):
        table.append(create_df(spark, SCHEMA, UNTOUCHED))
    with patch.dict("tillhouse.storage.table._OWN_BATCHES", clear=True):
        table.delete_window(WINDOW)
    assert_rows(table.read(), [*OUTSIDE_WINDOW, UNTOUCHED[0]])
    assert len(table.superseded()) == 5
    assert (
        rows_on_disk(table.path) - sum(map(rows_on_disk, table.superseded()))
        == table.read().count()
    )


def test_delete_window_on_non_partition_column(spark, tmp_path):
    unpartitioned = StoredTable(spark, str(tmp_path))
    unpartitioned.overwrite(
        create_df(
            spark, "day string", [("20210119",), ("20210120",), ("20210230",), (None,)]
        )
    )
    unpartitioned.delete_window(WINDOW, "day")
    assert_rows(unpartitioned.read(), [("20210119",), ("20210230",), (None,)])


@pytest.mark.parametrize(
    "foreign",
    [
        ("PE", WINDOW.end, 9),
        ("EC", date(2021, 3, 11), 9),
        ("EC", None, 9),
        (None, WINDOW.end, 9),
    ],
)
def test_batch_with_out_of_scope_row_is_rejected_and_leaves_no_files(
    spark, table, foreign
):
    files_before = list_table_files(table)
    with pytest.raises(InvalidBatchError):
        table.replace(
            create_df(spark, SCHEMA, [("EC", WINDOW.end, 8), foreign]),
            {"src": "EC"},
            WINDOW,
        )
    assert list_table_files(table) == files_before


def test_interrupted_write_leaves_table_unchanged_and_retry_succeeds(spark, table):
    new_rows = [("EC", WINDOW.end, 7)]
    with stopped_before_commit("sales"):
        table.replace(create_df(spark, SCHEMA, new_rows), {"src": "EC"}, WINDOW)
    assert_rows(table.read(), EC_ROWS + UNTOUCHED)
    table.replace(create_df(spark, SCHEMA, new_rows), {"src": "EC"}, WINDOW)
    assert_rows(table.read(), OUTSIDE_WINDOW + UNTOUCHED + new_rows)


def test_task_failure_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(
            table.read().withColumn(
                "id", F.when(F.col("id") > 400, F.raise_error("bad row")).otherwise(1)
            )
        )
    assert_rows(table.read(), EC_ROWS + UNTOUCHED)


def test_overwrite_allows_schema_change_and_removes_old_data(spark, table):
    table.overwrite(
        create_df(spark, "other string, src string, day date", [("x", "EC", None)])
    )
    assert_rows(table.read(), [("x", "EC", None)])
    assert rows_on_disk(table.path) == 1


def test_rewrite_fails_when_concurrent_writer_commits_first(spark, table):
    def append_concurrently(df):
        table.append(create_df(spark, SCHEMA, [("PE", None, 5)]))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df, append_concurrently)
    assert_rows(table.read(), [*EC_ROWS, *UNTOUCHED, ("PE", None, 5)])


def test_change_log_compacts_after_doubling_in_size(spark, tmp_path):
    log = ChangeLog(
        StoredTable(spark, str(tmp_path)),
        lambda df: first_per_key(df, ["id"], [F.desc("state")]),
    )
    batch_sizes = [100, 1, 60, 60, 1, 1]
    rows_written = [
        log.add(spark.range(size).withColumn("state", F.lit(state)))
        for state, size in enumerate(batch_sizes)
    ]
    assert rows_written == [100, 1, 60, 60, 100, 1]
    assert_rows(log.read().groupBy("state").count(), [(0, 40), (3, 59), (5, 1)])


def test_reload_subset_matches_columns_by_name_and_reports_rejections(spark, table):
    assert (
        reload_subset(
            table, create_df(spark, "id int, src string", [(5, "PE")]), {"src": "PE"}
        ).rows_written
        == 1
    )
    assert (
        "extra"
        in reload_subset(
            table, create_df(spark, "extra int, src string", [(5, "PE")]), {"src": "PE"}
        ).refusal
    )
    assert_rows(table.read({"src": "PE"}), [("PE", None, 5)])
    reload_subset(table, create_df(spark, SCHEMA, []), {"src": "EC"})
    assert_rows(table.read(), [("PE", None, 5)])


def test_partitioning_supports_multiple_columns_and_special_characters(spark, tmp_path):
    feeds = ["a/b", "50% ñ", "x=y", "007", "*", "a,b}"]
    stored_table = StoredTable(spark, f"{tmp_path}/odd name", Layout(("src", "feed")))
    schema = "src string, feed string, id int"
    stored_table.overwrite(
        create_df(
            spark, schema, [(src, feed, 0) for src in ("EC", "PE") for feed in feeds]
        )
    )
    for feed in feeds:
        stored_table.replace(
            create_df(spark, schema, [("EC", feed, 1)]), {"src": "EC", "feed": feed}
        )
    stored_table.rewrite(
        lambda df: df.filter("id = 1"), lambda df: df.withColumn("id", F.lit(2))
    )
    assert_rows(
        stored_table.read(),
        [
            (src, feed, row_id)
            for src, row_id in (("EC", 2), ("PE", 0))
            for feed in feeds
        ],
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    updates = create_df(
        spark, SCHEMA, [("EC", date(2021, 9, 1), 110), ("EC", None, None)]
    )
    partitions_before = set(table.version().folders)
    table.upsert(updates, ["id"], progress={"feed": 3})
    assert_rows(
        table.read(),
        [*EC_ROWS[1:], *UNTOUCHED, ("EC", date(2021, 9, 1), 110), ("EC", None, None)],
    )
    assert len(partitions_before - set(table.version().folders)) == 1
    assert table.has_applied({"feed": 3})
    assert not table.has_applied({"feed": 4})


def test_source_filter_prunes_partitions(table):
    assert "PartitionFilters: [isnotnull(src" in get_final_plan(
        table.read().filter("src = 'PE'")
    )


def test_recluster_writes_narrow_key_ranges_and_splits_hot_key(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1000).alias("key")
    stored_table = StoredTable(spark, str(tmp_path), Layout(("src",)))
    stored_table.overwrite(
        spark.range(80_000).select(F.lit("EC").alias("src"), key, "id")
    )
    assert recluster(stored_table, ["key"]) == 80_000
    file_keys = sorted(
        pq.read_table(path, partitioning=None)["key"].to_pylist()
        for path in stored_table.read().inputFiles()
    )
    assert all(keys == sorted(keys) and len(keys) < 20_000 for keys in file_keys)
    assert all(lower[-1] <= higher[0] for lower, higher in pairwise(file_keys))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialization_scope_deletes_files_on_exit(spark):
    with MaterializationScope(spark) as scope:
        file = Path(scope.write(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
