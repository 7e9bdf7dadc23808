"""Tests for the business rules and persisted output of the catalog loads, using handwritten rows."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.extracts import LOADED_AT, encrypt_texts, lookup_row, write_extract
from tillhouse import DateWindow, RunSettings, TableArea
from tillhouse.catalogs.documents import document_catalog_load
from tillhouse.catalogs.floor_area import floor_area_ec_load, floor_area_pe_load
from tillhouse.catalogs.geography import city_catalog_load, country_catalog_load
from tillhouse.catalogs.rates import rate_catalog_load
from tillhouse.catalogs.shipping import shipping_catalog_load
from tillhouse.catalogs.stores import store_catalog_load
from tillhouse.errors import SchemaMismatchError
from tillhouse.settings import SAMPLE_KEY

STORES = [
    lookup_row("storage", werks="T1", lgort="SH01", lgobe="Shop"),
    lookup_row("concept", werks="T1", almacen="SH01 front", name="Outlet"),
    lookup_row("budget", almacen="SH01", name="Exists already"),
    lookup_row("budget", almacen="NEW1", name="Planned"),
    lookup_row("storage", "PE", werks="P1", lgort="A", lgobe="NO USAR"),
    lookup_row("storage", "PE", werks="P1", lgort="B", lgobe="No usar"),
    lookup_row("storage", "PE", werks="P1", lgort="C"),
]


def test_store_catalog_adds_placeholder_per_centre_and_planned_stores(spark, tmp_path):
    expected = [
        ("EC", "T1", "SH01", "Shop", "Outlet", "SAP"),
        ("EC", "T1", "ND", "NO DEFINIDO", "NO DEFINIDO", "SAP"),
        ("EC", None, "NEW1", "Planned", None, "JDE"),
        ("PE", "P1", "B", "No usar", None, "SAP"),
    ]
    assert_rows(
        store_catalog_load(spark, write_extract(tmp_path, lookups=STORES * 2)), expected
    )


def test_null_storage_code_excludes_all_planned_stores(spark, tmp_path):
    raw_dir = write_extract(
        tmp_path, lookups=[*STORES, lookup_row("storage", werks="T1")]
    )
    assert store_catalog_load(spark, raw_dir).filter("origin = 'JDE'").isEmpty()


def test_exchange_rate_joins_to_every_country_using_its_currency(spark, tmp_path):
    def make_rate_row(currency: str, inverted_date: str, rate: str) -> dict:
        fields = {"tcurr": currency, "gdatu": inverted_date, "ukurs": Decimal(rate)}
        return lookup_row("rate", "PE", kurst="M", fcurr="USD", **fields)

    countries = [
        lookup_row("country", "PE", land1=code, waers="PEN") for code in ("PE", "XX")
    ]
    rates = [
        make_rate_row("PEN", "79789771", "3.5"),
        make_rate_row("PEN", "79789772", "0"),
        make_rate_row("BOB", "79789769", "7"),
    ]
    expected = [
        ("PE", date(2021, 2, 28), "USD", "PEN", 3.5),
        ("XX", date(2021, 2, 28), "USD", "PEN", 3.5),
        (None, None, "USD", "BOB", 7.0),
    ]
    assert_rows(
        rate_catalog_load(spark, write_extract(tmp_path, lookups=countries + rates)),
        expected,
    )


def test_reloading_source_from_another_tenant_preserves_other_source(
    spark, tmp_path, mart_dir
):
    countries = [
        lookup_row("country", land1="EC", waers="USD"),
        lookup_row("country", "PE", land1="PE", waers="PEN"),
        lookup_row("country", "PE", land1="BO", waers="BOB") | {"mandt": "410"},
    ]
    raw_dir = write_extract(tmp_path, lookups=countries)
    country_catalog_load(spark, raw_dir, mart_dir, RunSettings(run_ts=LOADED_AT))
    country_catalog_load(
        spark, raw_dir, mart_dir, RunSettings(("PE",), tenants={"PE": "410"})
    )
    stored_df = TableArea(spark, mart_dir).read("country_catalog")
    assert_rows(
        stored_df.select(
            "src", "land1", "currency", "source_system", F.col("run_ts") == LOADED_AT
        ),
        [("EC", "EC", None, "SAP", True), ("PE", "BO", "BOB", "SAP", False)],
    )


def test_missing_input_column_fails_load_before_writing(spark, tmp_path, mart_dir):
    path = Path(write_extract(tmp_path, lookups=STORES), "lookups.parquet")
    pq.write_table(pq.read_table(path).drop_columns("storage"), path)
    with pytest.raises(SchemaMismatchError, match="storage"):
        store_catalog_load(spark, str(tmp_path), mart_dir)
    assert not Path(mart_dir).exists()


def test_removes_accent_artifacts_from_province_names(spark, tmp_path):
    locations = [
        lookup_row("country", land1="EC", landx="Ecuador"),
        lookup_row("province", land1="EC", bland="1", bezei="ca’añar’’au d'or"),
        lookup_row(
            "city",
            land1="EC",
            bland="1",
            city_code="7",
            city_name="Azul",
            def_langu="S",
        ),
        lookup_row("city", land1="EC", bland="2", city_code="8", def_langu="S"),
    ]
    cities_df = city_catalog_load(spark, write_extract(tmp_path, lookups=locations))
    assert_rows(cities_df, [("EC", "Ecuador", "1", "CAÑAR D'OR", "7", "Azul")])


def test_floor_area_prefers_own_feed_and_only_ec_includes_missing_months(
    spark, tmp_path, mart_dir
):
    rows = [
        lookup_row("centre", werks="T1", origin="SAP"),
        lookup_row("area", feed="ALL", werks="T1", anio=2020, mes=1, metros=10),
        lookup_row("area", feed="OWN", werks="T1", anio=2020, mes=1, metros=20),
        lookup_row("area", feed="ALL", werks="T1", anio=2020, mes=13, metros=30),
        lookup_row("area", feed="HIST", werks="T1", id_tiempo=20200301, metros=40),
        lookup_row("area", feed="HIST", werks="T1", id_tiempo=20200402, metros=50),
        lookup_row("centre", "PE", werks="P1", bukrs="2", land1="BO"),
        lookup_row("country", "PE", land1="BO"),
        lookup_row(
            "area",
            "PE",
            feed="PE",
            werks="P1",
            bukrs="2",
            id_tiempo=20200215,
            metros=60,
        ),
        lookup_row(
            "area",
            "PE",
            feed="PE",
            werks="P1",
            bukrs="2",
            id_tiempo=20200415,
            metros=70,
        ),
    ]
    raw_dir = write_extract(tmp_path, lookups=rows)
    floor_area_ec_load(spark, raw_dir, mart_dir)
    floor_area_pe_load(spark, raw_dir, mart_dir)
    days_df = (
        TableArea(spark, mart_dir)
        .read("floor_area")
        .groupBy("land1", F.month("area_date"), "metros")
        .count()
    )
    assert_rows(
        days_df,
        [
            ("EC", 1, 20, 31),
            ("EC", 2, None, 29),
            ("EC", 3, 40, 31),
            ("BO", 2, 60, 29),
            ("BO", 4, 70, 30),
        ],
    )


def test_document_catalog_keeps_invoices_without_lines_and_encrypts_carrier(
    spark, tmp_path, mart_dir
):
    [encrypted_name] = encrypt_texts(spark, "Made-up Freight")
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[
            {"vbeln": "I1", "fkdat": "20210105"},
            {"vbeln": "I2", "fkdat": "20210201"},
        ],
        order_lines=[{"vbeln": "O1", "posnr": "10", "matnr": "A", "bstdk": "00000000"}],
        doc_flow=[
            {"vbelv": "O1", "vbeln": "D1", "vbtyp_n": "J", "matnr": "A"},
            {
                "vbelv": "D1",
                "vbeln": "S1",
                "vbtyp_n": "8",
                "erdat": "20210107",
                "tdlnr": "C1",
            },
        ],
        partners=[{"kind": "CARRIER", "partner_no": "C1", "name1": encrypted_name}],
    )
    settings = RunSettings(
        window=DateWindow(date(1900, 1, 1), date(2021, 1, 31)), cipher_key=SAMPLE_KEY
    )
    documents_df = document_catalog_load(spark, raw_dir, mart_dir, settings)
    assert_rows(
        documents_df.select("doc_kind", "posnr", "doc_date", "shipped_on", "carrier"),
        [
            ("PEDIDO", "10", date(1900, 1, 1), date(2021, 1, 7), "Made-up Freight"),
            ("VENTA", None, date(2021, 1, 5), None, None),
        ],
    )
    assert_rows(
        TableArea(spark, mart_dir).read("document_catalog").select("carrier"),
        [(encrypted_name,), (None,)],
    )


def test_shipping_fields_fall_back_independently_and_are_stored_encrypted(
    spark, tmp_path, mart_dir
):
    # The personal details and the corrupted phone value are synthetic.
    encrypted_doc, encrypted_mobile = encrypt_texts(spark, "doc-1", "000-1")
    order = {
        "buyer": {
            "name": "Buyer",
            "email": "buyer@example.invalid",
            "mobile": "000-1",
            "doc_number": encrypted_doc,
        },
        "address": {"name": "", "phone": b"damaged"},
        "entries": [{"pickup": "K"}, {"pickup": "K"}],
        "created_ts": datetime(2021, 1, 1, 3, 4, 5, tzinfo=UTC),
    }
    locations = [
        lookup_row("pickup", code="K", werks="T1", street="Mall", city="C"),
        lookup_row("geo", code="C", name="Misspelt", zone="Z0"),
        lookup_row("geo", code="C", name="City", zone="Z1"),
    ]
    raw_dir = write_extract(
        tmp_path,
        web_orders=[order | {"code": code} for code in "12"],
        lookups=locations,
    )
    catalog_df = shipping_catalog_load(
        spark,
        raw_dir,
        mart_dir,
        RunSettings(cipher_key=SAMPLE_KEY),
        excluded_codes=["2"],
    )
    assert_rows(
        catalog_df.select(
            "recipient", "email", "doc_number", "phone", "street", "city", "order_time"
        ),
        [("", "buyer@example.invalid", "doc-1", "000-1", "Mall", "City", "03:04:05")]
        * 2,
    )
    assert_rows(
        catalog_df.select("code", "pickup_werks", "pickup_zone"),
        [("1", "T1", "Z1"), ("2", None, None)],
    )
    stored_df = TableArea(spark, mart_dir).read("shipping_catalog")
    assert_rows(
        stored_df.select("doc_number", "phone", "source_system"),
        [(encrypted_doc, encrypted_mobile, "HYB")] * 2,
    )
