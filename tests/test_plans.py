"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re
from datetime import date

import pytest

from tests.support.billing import make_billing_tables
from tests.support.compare import get_final_plan
from tests.support.extracts import write_extract
from tillhouse import DateWindow, Mart, RawTables
from tillhouse.catalogs.documents import document_catalog
from tillhouse.sales.fact import ec_sales_fact, pe_sales_fact
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.stores import store_assignment_pe
from tillhouse.session import (
    INITIAL_PARTITIONS_CONF,
    apply_defaults,
    tune_shuffle_partitions,
)

# The JVM interprets methods above this size instead of JIT-compiling them, which is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def large_tables(large, configure) -> RawTables:
    """Return raw tables whose documents and partners are too large to broadcast, as on a cluster."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "600k"})
    return RawTables(large.spark, large.folder)


@pytest.fixture(params=[("EC", ec_sales_fact), ("PE", pe_sales_fact)], ids=["EC", "PE"])
def fact(request, large_tables, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    source, build = request.param
    return build(SalesInputs(large_tables, (source,)))


def capture_explain(df, capsys, mode: str) -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_fact_uses_only_equi_joins_and_no_python_udfs(fact, capsys):
    assert not re.findall(
        "Cartesian|NestedLoop|Python|SinglePartition",
        capture_explain(fact, capsys, "simple"),
    )


def test_fact_codegen_stays_under_jit_limit(fact, capsys):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", capture_explain(fact, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_date_window_is_pushed_down_to_header_and_line_scans(large_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    inputs = SalesInputs(
        large_tables, ("EC",), DateWindow(date(2023, 4, 1), date(2023, 4, 30))
    )
    pushed_filters = "".join(
        re.findall("PushedFilters: .*", get_final_plan(inputs.lines().select("posnr")))
    )
    assert "GreaterThanOrEqual(fkdat,20230401)" in pushed_filters
    assert "GreaterThanOrEqual(vbeln," in pushed_filters
    assert "EqualTo(mandt,300)" in pushed_filters


def test_deduplication_preserves_column_pruning(spark, tiny, capsys):
    plan = capture_explain(store_assignment_pe(spark, tiny.folder), capsys, "formatted")
    assert not re.findall("ReadSchema: .*(?:conditions|note|netwr)", plan)


def test_shuffle_partitions_grow_with_input_unless_set_explicitly(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session.range(1 << 40))
    apply_defaults(session)
    tune_shuffle_partitions(session.range(1000))
    assert session.conf.get(INITIAL_PARTITIONS_CONF, None) is None
    for num_rows in (1 << 30, 1 << 32, 1 << 31):
        tune_shuffle_partitions(session.range(num_rows))
    assert session.conf.get(INITIAL_PARTITIONS_CONF) == "2048"
    session.conf.set(INITIAL_PARTITIONS_CONF, "10")
    tune_shuffle_partitions(session.range(1 << 40))
    assert session.conf.get(INITIAL_PARTITIONS_CONF) == "10"


@pytest.mark.parametrize(
    ("source", "build"), [("EC", ec_sales_fact), ("PE", pe_sales_fact)]
)
def test_fact_skips_key_range_filters_when_window_covers_most_sales(
    spark, tmp_path, without_broadcast, capsys, source, build
):
    order = {"src": source, "vbeln": "O1", "posnr": "10", "bstnk": "W1"}
    raw = RawTables(
        spark,
        write_extract(
            tmp_path,
            **make_billing_tables({"B1": {"vgbel": "O1"}}, src=source),
            order_lines=[order]
        ),
    )
    fact = build(
        SalesInputs(raw, (source,), DateWindow(date(2020, 1, 1), date(2023, 4, 30)))
    )
    assert not re.findall(
        r"GreaterThanOrEqual\((?:vbeln|vbel2|code),",
        capture_explain(fact, capsys, "formatted"),
    )


@pytest.mark.parametrize(
    ("source", "build"), [("EC", ec_sales_fact), ("PE", pe_sales_fact)]
)
def test_fact_codegen_stays_under_jit_limit_when_products_are_not_broadcast(
    tiny, configure, capsys, source, build
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact = build(SalesInputs(RawTables(tiny.spark, tiny.folder), (source,)))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", capture_explain(fact, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_catalog_skips_key_range_filters_when_window_covers_most_documents(
    spark, tmp_path, without_broadcast, capsys
):
    order = {"src": "EC", "vbeln": "O1", "posnr": "10", "bstdk": "20210310"}
    mart = Mart(
        spark,
        write_extract(tmp_path, **make_billing_tables({"B1": {}}), order_lines=[order]),
    )
    catalog = document_catalog(mart.raw, mart.cipher, mart.settings.window)
    assert not re.findall(
        r"GreaterThanOrEqual\((?:vbeln|vbelv),",
        capture_explain(catalog, capsys, "formatted"),
    )
