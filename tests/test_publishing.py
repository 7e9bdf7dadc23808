"""Tests for publishing and purging warehouse tables."""

import json
import time
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, rows_on_disk
from tests.support.extracts import encrypt_texts
from tests.support.frames import InMemoryTables, create_df
from tests.support.stops import stopped_before_commit
from tests.support.work import measured_work
from tillhouse import DateWindow, Layout, TableArea, Warehouse
from tillhouse.errors import InvalidBatchError
from tillhouse.plans.publish_lists import PublishSpec
from tillhouse.publishing.drift import repair_drift
from tillhouse.publishing.retention import expired_window, purge, purge_expired
from tillhouse.publishing.runs import publish_waves
from tillhouse.publishing.warehouse import resolve_run_window
from tillhouse.settings import SAMPLE_KEY

DAYS = ["20201231", "20210101", "20210102", "20210230", None]
ROWS = [(src, day) for src in ("EC", "PE") for day in DAYS]
NEW_YEAR = DateWindow(date(2020, 12, 31), date(2021, 1, 1))
NOW = datetime(2023, 4, 30, tzinfo=UTC)


@pytest.fixture
def tables(spark):
    """Return a factory for sources whose `sales` table holds the given rows, tagged with a run number."""

    def make_tables(run_number: int, rows=ROWS) -> InMemoryTables:
        return InMemoryTables(
            sales=create_df(
                spark,
                "src string, day string, run int",
                [(*row, run_number) for row in rows],
            )
        )

    return make_tables


@pytest.fixture
def warehouse(spark, tmp_path, tables):
    target = Warehouse(spark, str(tmp_path), SAMPLE_KEY)
    target.publish(tables(1), "sales", initial=True, date_column="day")
    return target


def test_publish_decrypts_columns_and_uses_target_name(spark, tmp_path):
    # The last value is deliberately corrupt.
    people = create_df(
        spark, "name binary", zip([*encrypt_texts(spark, " Ñu ", ""), None, b"damaged"])
    )
    target = Warehouse(spark, str(tmp_path), SAMPLE_KEY)
    report = target.publish(InMemoryTables(people=people), "people", target="names")
    assert (report.table_name, report.load_mode, report.rows_written) == (
        "names",
        "FULL",
        4,
    )
    assert_rows(target.read("names"), zip([" Ñu ", "", None, None]))


def test_publish_handles_edge_case_columns_and_keeps_one_copy_on_disk(spark, tmp_path):
    (ciphertext,) = encrypt_texts(spark, "x")
    source_tables = InMemoryTables(
        odd=create_df(
            spark,
            "src string, `c.d` binary, `e``f` int",
            [("", ciphertext, 1), (None, None, 2), ("EC", b"?", 3)],
        )
    )
    target = Warehouse(spark, str(tmp_path), SAMPLE_KEY)
    assert [
        target.publish(source_tables, "odd").unreadable_values for _ in range(3)
    ] == [1, 1, 1]
    assert_rows(target.read("odd"), [("", "x", 1), (None, None, 2), ("EC", None, 3)])
    assert rows_on_disk(target.folder) == 3


def test_missing_or_wrong_key_leaves_published_table_unchanged(spark, tmp_path):
    people = InMemoryTables(
        people=create_df(spark, "name binary", zip(encrypt_texts(spark, *"abcde")))
    )
    Warehouse(spark, str(tmp_path), SAMPLE_KEY).publish(people, "people")
    with pytest.raises(ValueError, match="cipher key"):
        Warehouse(spark, str(tmp_path))
    # Dummy encryption key, for this test only.
    wrong_key_warehouse = Warehouse(spark, str(tmp_path), "not-the-real-key")
    with pytest.raises(InvalidBatchError, match="0 of 5"):
        wrong_key_warehouse.publish(people, "people")
    assert_rows(wrong_key_warehouse.read("people"), zip("abcde"))


def test_external_tools_read_current_rows_via_manifest(warehouse, tables):
    warehouse.publish(
        tables(2), "sales", start=NEW_YEAR.end, end=NEW_YEAR.end, date_column="day"
    )
    table_dir = Path(warehouse.folder, "sales")
    files = [
        f"{table_dir}/_data/{folder}/*.parquet"
        for folder in json.loads((table_dir / "_current.json").read_text())["folders"]
    ]
    assert_rows(
        warehouse.read("sales"),
        duckdb.read_parquet(files, hive_partitioning=False).fetchall(),
    )


def test_incremental_publish_prunes_source_partitions(spark, tmp_path, tables):
    mart = TableArea(spark, f"{tmp_path}/mart", {"sales": Layout(("src",), "day")})
    mart.table("sales").overwrite(
        tables(
            1,
            [
                (src, f"2021{month:02}15")
                for src in ("EC", "PE")
                for month in range(1, 13)
            ],
        )["sales"]
    )
    with measured_work(spark) as metrics:
        Warehouse(spark).publish(
            mart,
            "sales",
            start="2021-03-01",
            end="2021-04-30",
            date_column="day",
            source="EC",
        )
    assert metrics["read"] == metrics["written"] == 2


def test_repair_drift_reports_differences_and_republishes_only_affected_days(
    spark, tmp_path
):
    old_name, new_name = encrypt_texts(spark, "old", "new")
    unchanged_rows = [
        ("EC", "20210101", 1, old_name),
        ("PE", "20210101", 1, None),
        ("EC", "20210102", 2, old_name),
    ]
    before, after = (
        InMemoryTables(
            sales=create_df(
                spark,
                "src string, day string, id int, name binary",
                unchanged_rows + rows,
            )
        )
        for rows in (
            [("EC", "20210101", 3, old_name), ("EC", "20210301", 4, old_name)],
            [("EC", "20210101", 3, new_name), ("EC", None, 5, new_name)],
        )
    )
    target = Warehouse(spark, str(tmp_path), SAMPLE_KEY)
    target.publish(before, "sales", initial=True, date_column="day")
    with stopped_before_commit("sales"):
        repair_drift(target, after, "sales", ["id"], "day")
    findings = repair_drift(target, after, "sales", ["id"], "day").select(
        "id", "finding", "changed_columns", "republished"
    )
    expected_drift = [
        (3, "CHANGED", "name", True),
        (4, "SURPLUS", None, True),
        (5, "MISSING", None, True),
    ]
    assert_rows(
        findings,
        [
            (1, "SAME", None, True),
            (1, "SAME", None, False),
            (2, "SAME", None, False),
            *expected_drift,
        ],
    )
    assert_rows(target.read("sales_findings").select("id"), zip([3, 4, 5]))
    assert_rows(
        target.read("sales").select("id", "name"),
        [(1, "old"), (1, None), (2, "old"), (3, "new"), (5, "new")],
    )


def test_publish_atomically_replaces_window_for_one_source(warehouse, tables):
    def publish():
        source_tables = tables(2, [row for row in ROWS if row[1] != "20201231"])
        window = {"start": "2020-12-31", "end": "2021-01-01"}
        return warehouse.publish(
            source_tables, "sales", **window, date_column="day ", source="EC"
        )

    with stopped_before_commit("sales"):
        publish()
    assert_rows(warehouse.read("sales"), [(*row, 1) for row in ROWS])
    for _ in range(2):
        assert publish().rows_written == 1
        assert_rows(
            warehouse.read("sales"),
            [("EC", "20210101", 2), *((*row, 1) for row in ROWS[2:])],
        )


@pytest.mark.parametrize(
    "parameter", [{"initial": True}, {"start": " "}, {"end": "*"}, {"date_column": "*"}]
)
def test_initial_flag_or_missing_parameter_triggers_full_load(
    warehouse, tables, parameter
):
    incremental_args = {
        "start": NEW_YEAR.start,
        "end": NEW_YEAR.end,
        "date_column": "day",
    }
    assert (
        warehouse.publish(tables(2), "sales", **incremental_args | parameter).load_mode
        == "FULL"
    )
    assert_rows(warehouse.read("sales"), [(*row, 2) for row in ROWS])


def test_snapshot_overwrites_last_day_even_when_empty(warehouse, tables):
    assert (
        warehouse.publish_snapshot(
            tables(2, [("EC", "20201231")]), "sales", "day", NEW_YEAR
        ).rows_written
        == 0
    )
    assert_rows(
        warehouse.read("sales"), [(*row, 1) for row in ROWS if row[1] != "20210101"]
    )


def test_run_window_defaults_to_lookback_period():
    assert resolve_run_window("", None, date(2023, 4, 30), 30) == DateWindow(
        date(2023, 3, 31), date(2023, 4, 30)
    )
    assert (
        resolve_run_window("2020-12-31", date(2021, 1, 1), date(2023, 4, 30))
        == NEW_YEAR
    )


def test_failed_table_blocks_next_wave_and_retry_is_idempotent(warehouse, tables):
    waves = [
        [PublishSpec("sales", "day"), PublishSpec("stores")],
        [PublishSpec("stock", "day", snapshot=True)],
    ]
    sales = tables(2)["sales"]
    failing_source = InMemoryTables(
        sales=sales,
        stock=sales,
        stores=sales.withColumn("run", F.raise_error("bad row").cast("int")),
    )
    with pytest.raises(Exception, match="bad row"):
        publish_waves(failing_source, warehouse, waves, NEW_YEAR)
    assert warehouse.names() == ["sales"]
    report = publish_waves(
        InMemoryTables(failing_source, stores=sales), warehouse, waves, NEW_YEAR
    )
    expected = [("sales", 1, 4), ("stores", 1, 10), ("stock", 2, 2)]
    assert_rows(report.select("table_name", "wave", "rows_written"), expected)
    assert_rows(warehouse.read("sales").drop("run"), ROWS)


def test_publish_is_cancelled_on_table_timeout(spark, tmp_path):
    slow_source = InMemoryTables(numbers=spark.range(10**15).filter("xxhash64(id) = 0"))
    target = Warehouse(spark, str(tmp_path), SAMPLE_KEY)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError, match="numbers"):
        publish_waves(
            slow_source,
            target,
            [[PublishSpec("numbers")]],
            NEW_YEAR,
            seconds_per_table=1,
        )
    assert time.monotonic() - start_time < 60
    assert target.names() == []


def test_retention_year_rolls_over_at_local_midnight():
    assert expired_window(datetime(2024, 1, 1, 4, 59, tzinfo=UTC)).end == date(
        2020, 12, 31
    )
    assert expired_window(datetime(2024, 1, 1, 5, 0, tzinfo=UTC)).end == date(
        2021, 12, 31
    )


def test_retention_keeps_undated_rows_and_does_not_rewrite_partitions(warehouse):
    original_folders = set(warehouse.table("sales").version().folders)
    for _ in range(2):
        assert [
            report.table_name
            for report in purge_expired(warehouse, {"sales": "day"}, NOW)
        ] == ["sales"]
        assert_rows(
            warehouse.read("sales"), [(*row, 1) for row in ROWS if row[1] != "20201231"]
        )
    assert set(warehouse.table("sales").version().folders) < original_folders
    assert rows_on_disk(warehouse.folder) == len(ROWS) - 2


@pytest.mark.parametrize(
    ("start", "deleted"), [("2021-01-02", "20210102"), ("", "20201231")]
)
def test_purge_deletes_given_range_or_defaults_to_expired_dates(
    warehouse, start, deleted
):
    purge(warehouse, "sales", "day", NOW, start, "2021-12-31")
    assert_rows(
        warehouse.read("sales"), [(*row, 1) for row in ROWS if row[1] != deleted]
    )
