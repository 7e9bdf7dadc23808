"""Tests for the daily build of the full mart."""

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows
from tests.support.extracts import write_extract
from tests.support.stops import stopped_before_commit
from tillhouse import DateWindow, Mart, RunSettings, TableArea
from tillhouse.errors import SchemaMismatchError
from tillhouse.plans.daily_run import mart_daily_run
from tillhouse.statements import load_statement

SAMPLE_RUN = RunSettings().completed(is_trial=True)

# The last job to write each (table, source) pair.
LAST_WRITERS = {
    ("rate_catalog", "PE"): "rate_catalog_load",
    ("city_catalog", "EC"): "city_catalog_load",
    ("floor_area", "EC"): "floor_area_ec_load",
    ("floor_area", "PE"): "floor_area_pe_load",
    ("document_catalog", "EC"): "document_catalog_load",
    ("shipping_catalog", "EC"): "shipping_catalog_load",
    ("payment_collections", "EC"): "payment_collections_load",
    ("stock_movements", "EC"): "stock_movements_load",
    ("sales_fact", "EC"): "sales_fact_ec_load",
    ("sales_fact", "PE"): "open_orders_refresh",
}


def expected_sizes(extract) -> list[tuple]:
    counts = [
        (*table_source, extract.query(load_statement(job)).num_rows)
        for table_source, job in LAST_WRITERS.items()
    ]
    for table in ("store_catalog", "country_catalog"):
        counts += extract.rows(
            f"SELECT '{table}', src, count(*) FROM ({load_statement(f'{table}_load')}) GROUP BY src"
        )
    return counts


def test_failed_run_resumes_with_original_timestamp_and_skips_completed_jobs(
    spark, tiny, mart_dir
):
    initial_settings = replace(SAMPLE_RUN, run_ts=datetime(2023, 5, 1, tzinfo=UTC))
    with stopped_before_commit("sales_fact"):
        mart_daily_run(spark, tiny.folder, mart_dir, initial_settings)
    assert_rows(
        mart_daily_run(spark, tiny.folder, mart_dir, SAMPLE_RUN), expected_sizes(tiny)
    )

    mart = TableArea(spark, mart_dir)
    assert mart.table("store_catalog").version().number == 1
    for name in mart.names():
        stored_df = mart.read(name)
        assert stored_df.filter(stored_df.run_ts != initial_settings.run_ts).isEmpty()


def test_rerun_after_success_reloads_only_selected_source(spark, tiny, mart_dir):
    for _ in range(2):
        counts_df = mart_daily_run(
            spark, tiny.folder, mart_dir, replace(SAMPLE_RUN, sources=("PE",))
        )
        assert_rows(counts_df, [row for row in expected_sizes(tiny) if row[1] == "PE"])
    assert TableArea(spark, mart_dir).table("store_catalog").version().number == 2


def test_validates_input_schemas_of_later_jobs_before_first_write(
    spark, tmp_path, mart_dir
):
    path = Path(write_extract(tmp_path), "goods_movements.parquet")
    pq.write_table(pq.read_table(path).drop_columns("menge"), path)
    with pytest.raises(SchemaMismatchError, match="menge"):
        mart_daily_run(spark, str(tmp_path), mart_dir, SAMPLE_RUN)
    assert not Path(mart_dir).exists()


@pytest.mark.parametrize(
    "bad",
    [
        {"sources": ("CL",)},
        {"sources": ()},
        {"mode": "fast"},
        {"tenants": {"EC": ""}},
        {"run_ts": datetime.min},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        RunSettings(**bad)


def test_persisted_run_loads_through_run_date_and_requires_cipher_key(
    spark, tiny, mart_dir
):
    settings = Mart(
        spark,
        tiny.folder,
        mart_dir,
        RunSettings(run_ts=datetime(2031, 5, 1, 12, tzinfo=UTC)),
    ).settings
    assert settings.window.end == date(2031, 5, 1)
    with pytest.raises(ValueError, match="cipher key"):
        mart_daily_run(spark, tiny.folder, mart_dir)
    assert not Path(mart_dir).exists()


def test_date_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        DateWindow(date(2023, 1, 2), date(2023, 1, 1))
