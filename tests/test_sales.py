"""Tests for sales business rules on hand-built documents, and for how loads update the stored sales."""

from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.support.billing import make_billing_tables, billing_header, billing_line
from tests.support.compare import assert_rows, assert_same_table, collect_row_counts
from tests.support.extracts import LOADED_AT, lookup_row, write_extract
from tests.support.frames import create_df
from tests.support.stops import stopped_before_commit
from tillhouse import (
    DateWindow,
    Layout,
    Mart,
    Mode,
    RunSettings,
    StoredTable,
    TableArea,
)
from tillhouse.sales.catch_up import load_sales_incrementally
from tillhouse.sales.costs import cost_cascade_ec, ledger_real_cost
from tillhouse.sales.fact import sales_fact_ec_load, sales_fact_pe_load
from tillhouse.sales.measures import sales_base_ec, sales_base_pe
from tillhouse.sales.open_orders import open_orders_refresh
from tillhouse.sales.order_links import invoice_order_link, returns_double_entry
from tillhouse.sales.parties import sales_parties_ec, with_hex_ids
from tillhouse.sales.reprocess import reprocess_billed_lines
from tillhouse.sales.restatement import RestatementReport, restate_stored_sales
from tillhouse.statements import load_statement

DAY = date(2021, 3, 10)
NEXT_DAY = date(2021, 3, 11)
MARCH = DateWindow(date(2021, 3, 1), date(2021, 3, 31))


def test_ec_sign_rules_apply_except_to_pos_ticket_net(spark, tmp_path):
    sign_rules = {"CREDIT": -1, "FREE": 0, "ZTKF": 1}
    doc_types = [*sign_rules, "UNRULED"]
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[billing_header(fkart, fkart=fkart) for fkart in doc_types],
        billing_lines=[
            billing_line(fkart, netwr=-10, cost=Decimal("-0.05"))
            for fkart in [*doc_types, "NO HEADER"]
        ]
        * 2,
        lookups=[
            lookup_row("sign_rule", fkart=fkart, qty_sign=sign, value_sign=sign)
            for fkart, sign in sign_rules.items()
        ],
    )
    unit_cost = Decimal("0.03")
    assert_rows(
        sales_base_ec(spark, raw_dir).select("vbeln", "qty", "net", "unit_cost"),
        [
            ("CREDIT", -2, -10, -unit_cost),
            ("FREE", 0, 0, 0),
            ("ZTKF", 2, -10, unit_cost),
            ("UNRULED", 2, 10, unit_cost),
        ],
    )


def test_missing_sign_rule_keeps_all_bolivia_measures_but_only_peru_net_and_cost(
    spark, tmp_path
):
    countries = ["PE", "BO", "CL"]
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[billing_header(code, "PE", land1=code) for code in countries]
        + [billing_header("ruled", "PE", fkart="C")],
        billing_lines=[
            billing_line(doc_no, "PE", cost=4, fkimg=Decimal("2.9"), mwsbp=1)
            for doc_no in [*countries, "ruled"]
        ],
        lookups=[lookup_row("sign_rule", "PE", fkart="C", qty_sign=-1, value_sign=-1)],
    )
    assert_rows(
        sales_base_pe(spark, raw_dir).select("vbeln", "qty", "net", "tax", "cost"),
        [
            ("PE", None, 10, None, 4),
            ("BO", Decimal("2.9"), 10, 1, 4),
            ("ruled", -2, -10, -1, -4),
        ],
    )


def test_ec_cost_cascade_applies_fallbacks_in_order(spark, tmp_path):
    web_store = {"werks": "WC03", "lgort": "PR01"}
    groups = {
        "stocked": "R",
        "priced": "R",
        "neither": "R",
        "service": "S",
        "priced service": "S",
    }
    lines = [
        billing_line(
            "1", posnr=name, matnr=name, cost=99, till_seller=b"s", **web_store
        )
        for name in groups
    ]
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[billing_header("1"), billing_header("2", fkdat="20200927")],
        billing_lines=[
            *lines,
            lines[0] | {"posnr": "no seller", "till_seller": None},
            lines[0] | {"posnr": "too early", "vbeln": "2"},
        ],
        products=[{"matnr": name, "grp": group} for name, group in groups.items()],
        partners=[{"kind": "STAFF", "partner_no": "1", "tax_id": b"s"}],
        lookups=[
            lookup_row("centre", werks="WC03", land1="EC", vtweg="50"),
            lookup_row("storage", **web_store),
        ],
        cost_feeds=[
            {
                "feed": "STOCK",
                "matnr": "stocked",
                "fecha": "20210331",
                "quantity": 4,
                "amount": 12,
                **web_store,
            },
            *(
                {"feed": "PRICE", "matnr": name, "amount": 5, **web_store}
                for name in groups
                if name.startswith("pr")
            ),
            {"feed": "PRICE", "matnr": "stocked", "amount": 7, **web_store},
        ],
    )
    expected = [
        ("stocked", 6, 3),
        ("priced", 10, 5),
        ("neither", 0, 0),
        ("service", 0, 0),
        ("priced service", 10, 5),
        ("no seller", 0, 0),
        ("too early", -1, -1),
    ]
    assert_rows(cost_cascade_ec(spark, raw_dir).drop("vbeln"), expected)


def test_ledger_cost_applies_only_to_web_sales_and_deduplicates_postings(
    spark, tmp_path
):
    item = {"matnr": "A", "werks": "W"}
    postings = [("51", 3), ("51", 3), ("52", 3), ("41", 50)]
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[
            billing_header("web", vtweg="50"),
            billing_header("cancelled", vtweg="50", vbtyp="N"),
            billing_header("shop"),
        ],
        billing_lines=[
            billing_line(doc_no, cost=1, vgbel="O", vgpos="1", **item)
            for doc_no in ("web", "cancelled", "shop")
        ],
        ledger_lines=[
            {"vbel2": "O", "posn2": "1", "hkont": account, "dmbtr": amount, **item}
            for account, amount in postings
        ],
    )
    costs = ledger_real_cost(spark, raw_dir).select("vbeln", "real_cost", "margin")
    assert_rows(costs, [("web", 6, 4), ("cancelled", -6, 16), ("shop", 1, 9)])


def test_anonymous_accounts_are_masked_unless_pos_identifies_customer(spark, tmp_path):
    # Single bytes are placeholders for encrypted synthetic tax IDs.
    headers = [
        billing_header("anonymous", kunrg="W", till_tax_id=b"\x09"),
        billing_header("named at till", kunrg="W", till_tax_id=b"\x02"),
        billing_header("account", kunrg="C"),
        billing_header("unknown", kunrg="X"),
    ]
    customers = [
        {"kind": "CUSTOMER", "partner_no": "W", "ktokd": "ZCDT", "tax_id": b"\x01"},
        {"kind": "CUSTOMER", "partner_no": "C", "tax_id": b"\x02"},
        {"kind": "CUSTOMER", "partner_no": "C again", "tax_id": b"\x02"},
    ]
    lines = [billing_line(header["vbeln"]) for header in headers]
    raw_dir = write_extract(
        tmp_path, billing_headers=headers, billing_lines=lines, partners=customers
    )
    assert_rows(
        sales_parties_ec(spark, raw_dir).select("vbeln", "payer", "customer_id"),
        [
            ("anonymous", None, None),
            ("named at till", None, "02"),
            ("account", "C", "02"),
            ("unknown", "X", None),
        ],
    )


def test_return_is_booked_twice_and_joins_order_on_its_own_line_number(spark, tmp_path):
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[
            billing_header("later", fkart="ZTNE", fkdat="20210311"),
            billing_header("same day", fkart="ZTNE"),
        ],
        billing_lines=[
            billing_line(doc_no, vgbel="O", vgpos="20")
            for doc_no in ("later", "same day")
        ],
        order_lines=[
            {"vbeln": "O", "posnr": "10", "bstdk": "20210310", "zzestado": "own"},
            {"vbeln": "O", "posnr": "20", "bstdk": "20200101", "zzestado": "billed"},
        ],
    )
    assert_rows(
        invoice_order_link(spark, raw_dir).select("order_no", "order_status"),
        [("O", "own")] * 2,
    )
    assert_rows(
        returns_double_entry(spark, raw_dir).select(
            "vbeln", "return_flag", "booked_on"
        ),
        [("later", 0, DAY), ("later", 1, NEXT_DAY), ("same day", None, DAY)],
    )


@pytest.mark.parametrize(
    ("mode", "web_cost"), [(Mode.REPROCESS, 24), (Mode.OPERATIONAL, None)]
)
def test_peru_usd_sales_are_restated_and_only_reprocess_uses_historical_web_costs(
    spark, tmp_path, mode, web_cost
):
    usd_fields = {"src": "PE", "waerk": "USD", "fkart": "F"}
    raw_dir = write_extract(
        tmp_path,
        billing_headers=[
            billing_header("quoted", **usd_fields),
            billing_header("unquoted", fkdat="20210311", **usd_fields),
        ],
        billing_lines=[
            billing_line(doc_no, "PE", cost=1, matnr="A")
            for doc_no in ("quoted", "unquoted")
        ],
        cost_feeds=[
            {
                "src": "PE",
                "land1": "PE",
                "feed": "WEB_HIST",
                "matnr": "A",
                "fecha": "20210310",
                "amount": 3,
            },
            {
                "src": "PE",
                "land1": "BO",
                "feed": "WEB",
                "matnr": "A",
                "fecha": "20210310",
                "amount": 100,
            },
        ],
        lookups=[
            lookup_row(
                "rate",
                "PE",
                kurst="M",
                fcurr="USD",
                tcurr="PEN",
                gdatu="79789689",
                ukurs=4,
            ),
            lookup_row("country", "PE", land1="PE", waers="PEN"),
            lookup_row("sign_rule", "PE", fkart="F", qty_sign=1, value_sign=1),
        ],
    )
    sales = sales_fact_pe_load(spark, raw_dir, settings=RunSettings(mode=mode))
    assert_rows(
        sales.select("vbeln", "waerk", "net", "margin", "web_cost"),
        [("quoted", "PEN", 40, 9, web_cost), ("unquoted", "PEN", None, 9, None)],
    )


def test_window_load_without_broadcast_replaces_only_its_source_and_dates(
    spark, sample, mart_dir, configure
):
    first_run = RunSettings(window=DateWindow(date(2021, 2, 1), date(2021, 3, 20)))
    ec, pe = (
        load(spark, sample.folder, mart_dir, first_run)
        for load in (sales_fact_ec_load, sales_fact_pe_load)
    )
    ec_before = collect_row_counts(ec.filter(ec.sale_date < DAY))
    pe_before = collect_row_counts(pe)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    second_run = RunSettings(window=DateWindow(DAY, date(2021, 4, 15)))
    assert_same_table(
        sales_fact_ec_load(spark, sample.folder, mart_dir, second_run),
        sample.query(
            f"FROM ({load_statement('sales_fact_ec_load')}) WHERE sale_date BETWEEN '{DAY}' AND '2021-04-15'"
        ),
    )
    stored = TableArea(spark, mart_dir).read("sales_fact")
    unchanged = with_hex_ids(stored.filter(stored.run_ts == first_run.run_ts))
    assert collect_row_counts(unchanged.filter("src = 'EC'"), *ec.columns) == ec_before
    assert collect_row_counts(unchanged.filter("src = 'PE'"), *pe.columns) == pe_before


def test_skew_join_on_hot_documents_does_not_change_sales_fact(
    spark, soiled, without_broadcast
):
    largest_docs = soiled.rows(
        "SELECT vbeln FROM billing_lines GROUP BY vbeln ORDER BY count(*) DESC LIMIT 5"
    )
    hot_keys = create_df(
        spark, "_hot string, _lanes long", [(doc_no, 7) for (doc_no,) in largest_docs]
    )
    with patch("tillhouse.sources.documents.hot_keys", return_value=hot_keys):
        sales = sales_fact_pe_load(spark, soiled.folder)
    assert_same_table(sales, soiled.query(load_statement("sales_fact_pe_load")))


def test_open_orders_refresh_replaces_stale_orders_in_both_countries(
    spark, tmp_path, mart_dir
):
    def refresh(*orders: tuple[str, str, str]):
        raw_dir = write_extract(
            tmp_path,
            billing_headers=[
                billing_header("billed", "PE"),
                billing_header("billed early", "PE"),
            ],
            billing_lines=[
                billing_line("billed", "PE"),
                billing_line("billed early", "PE", aubel="lima"),
            ],
            order_lines=[
                {
                    "src": "PE",
                    "vbeln": order_no,
                    "posnr": "10",
                    "land1": country,
                    "zzestado": status,
                }
                for order_no, country, status in [("lima", "PE", "02"), *orders]
            ],
        )
        return open_orders_refresh(spark, raw_dir, mart_dir).select("vbeln")

    assert_rows(refresh(("first", "BO", "02")), [("billed",), ("first",)])
    updated_orders = [("first", "BO", "03"), ("second", "BO", "02")]
    with stopped_before_commit("sales_fact"):
        refresh(*updated_orders)
    for _ in range(2):
        assert_rows(refresh(*updated_orders), [("billed",), ("second",)])


def test_late_arriving_order_splits_stored_return_despite_interrupted_load(
    spark, tmp_path, mart_dir
):
    late_loaded_at = LOADED_AT + timedelta(days=9)
    sales = make_billing_tables(
        {"return": {"fkart": "ZTNE", "vgbel": "O", "vgpos": "10"}, "untouched": {}}
    )
    order = {
        "vbeln": "O",
        "posnr": "10",
        "bstdk": "20200101",
        "loaded_at": late_loaded_at,
    }
    mart = Mart(
        spark,
        write_extract(tmp_path, **sales, order_lines=[order]),
        mart_dir,
        RunSettings(("EC",)),
    )
    assert load_sales_incrementally(mart, until=late_loaded_at) == 2
    with stopped_before_commit("sales_fact"):
        load_sales_incrementally(mart)
    assert [load_sales_incrementally(mart) for _ in range(2)] == [2, 0]
    stored = mart.read("sales_fact").select("vbeln", "return_flag")
    assert_rows(stored, [("return", 0), ("return", 1), ("untouched", None)])


def test_restatement_is_idempotent_and_reports_missing_rates(spark, tmp_path):
    ineligible = [
        ("BO", "USD", DAY, 1.0),
        ("PE", None, DAY, 1.0),
        ("PE", "USD", None, 1.0),
        ("PE", "USD", date.max, 1.0),
    ]
    eligible = [("PE", "USD", DAY, 1.0), ("PE", "USD", NEXT_DAY, 1.0)]
    table = StoredTable(spark, str(tmp_path), Layout(date_column="sale_date"))
    table.overwrite(
        create_df(
            spark,
            "land1 string, waerk string, sale_date date, net double",
            ineligible + eligible,
        )
    )
    rates = create_df(
        spark,
        "land1 string, valid_on date, rate double",
        [("PE", DAY, 4.0), ("BO", DAY, 7.0)],
    )
    assert restate_stored_sales(table, rates, MARCH, ["net"]) == RestatementReport(
        restated=2, without_rate=1
    )
    assert restate_stored_sales(table, rates, MARCH, ["net"]) == RestatementReport(
        restated=0, without_rate=0
    )
    assert_rows(
        table.read(),
        [*ineligible, ("PE", "PEN", DAY, 4.0), ("PE", "PEN", NEXT_DAY, None)],
    )


def test_reprocessing_loads_late_arriving_lines_only_within_window(spark, tmp_path):
    documents = [
        ("EC", "1", "20210310"),
        ("EC", "2", "20210311"),
        ("EC", "3", "20210312"),
        ("PE", "2", "20210311"),
    ]
    headers = create_df(spark, "src string, vbeln string, fkdat string", documents)
    table = StoredTable(spark, str(tmp_path), Layout(("src",), "sale_date"))

    def make_lines(*keys: tuple[str, str]):
        schema = "src string, vbeln string, posnr string, matnr string, netwr int"
        return create_df(spark, schema, [(*key, "10", None, None) for key in keys])

    reprocess_billed_lines(
        table,
        make_lines(("EC", "3"), ("PE", "2")),
        headers,
        ["EC", "PE"],
        MARCH,
        run_no=1,
    )
    late_lines = make_lines(("EC", "1"), ("EC", "2"), ("EC", "2"))
    assert (
        reprocess_billed_lines(
            table,
            late_lines,
            headers,
            ["EC"],
            DateWindow(NEXT_DAY, MARCH.end),
            run_no=2,
        )
        == 1
    )
    assert_rows(
        table.read().select("src", "vbeln", "run_no"), [("PE", "2", 1), ("EC", "2", 2)]
    )
