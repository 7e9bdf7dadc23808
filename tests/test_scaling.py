"""Scaling tests: a window load's work must not grow with history, and hot keys must be split across tasks."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.billing import make_billing_tables
from tests.support.extracts import write_extract
from tests.support.work import measured_work
from tillhouse import DateWindow, Mart, RawTables, RunSettings
from tillhouse.catalogs.documents import document_catalog_load
from tillhouse.models.recommendations import recommend
from tillhouse.operators.shapes import align_to_schema
from tillhouse.sales.fact import ec_sales_fact, sales_fact_ec_load, sales_fact_pe_load
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.streaming.order_payments import match_payments

APRIL = DateWindow(date(2023, 4, 1), date(2023, 4, 30))


def write_order_history(output_dir, src: str, num_old_orders: int) -> str:
    """Write web orders with invoices, deliveries and costs: 100 in April 2023, one a return of the oldest order."""
    days = ["20210101"] + ["20210310"] * num_old_orders + ["20230410"] * 100
    orders = [
        {
            "src": src,
            "land1": src,
            "vbeln": f"O{n:06}",
            "posnr": "10",
            "bstdk": day,
            "matnr": f"M{n}",
            "werks": "WC03",
        }
        for n, day in enumerate(days)
    ]
    sales = {
        f"B{n:06}": {"fkdat": day, "vgbel": f"O{n:06}", "matnr": f"M{n}"}
        for n, day in enumerate(days)
    }
    sales[max(sales)] |= {"vgbel": "O000000", "matnr": "M0", "fkart": "ZTNE"}
    links = [
        o | {"vbelv": o["vbeln"], "vbeln": f"D{o['vbeln']}", "vbtyp_n": "J"}
        for o in orders
    ]
    return write_extract(
        output_dir,
        **make_billing_tables(sales, src=src, vgpos="10", werks="WC03", vtweg="50"),
        order_lines=[
            o | {"bstnk": o["vbeln"], "roles": [{"parvw": "VE", "pernr": "1"}]}
            for o in orders
        ],
        web_orders=[{"src": src, "code": o["vbeln"]} for o in orders],
        ledger_lines=[
            o | {"vbel2": o["vbeln"], "posn2": "10", "hkont": "51", "dmbtr": 3}
            for o in orders
        ],
        doc_flow=links
        + [link | {"vbelv": link["vbeln"], "vbtyp_n": "X"} for link in links],
        cost_feeds=[
            o
            | {
                "feed": feed,
                "fecha": o["bstdk"],
                "lgort": "PR01",
                "quantity": 1,
                "amount": 2,
            }
            for o in orders
            for feed in ("WEB", "STOCK")
        ],
    )


@pytest.mark.parametrize(
    ("load", "src", "rows"),
    [
        (sales_fact_ec_load, "EC", 101),
        (sales_fact_pe_load, "PE", 101),
        (document_catalog_load, "EC", 200),
    ],
)
def test_window_load_shuffle_does_not_grow_with_history(
    spark, tmp_path, without_broadcast, load, src, rows
):
    shuffle_counts = []
    for num_old_orders in (1000, 10_000):
        raw_dir = write_order_history(
            tmp_path / str(num_old_orders), src, num_old_orders
        )
        with measured_work(spark) as metrics:
            result = load(spark, raw_dir, settings=RunSettings(window=APRIL))
        shuffle_counts.append(metrics["shuffled"])
        assert result.count() == rows
    assert shuffle_counts[1] < 1.1 * shuffle_counts[0]


@pytest.fixture
def many_tasks(configure, without_broadcast):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )


def skewed_key():
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")


def test_sales_fact_splits_skewed_customer_and_product_keys(
    spark, tmp_path, many_tasks
):
    raw_dir = write_extract(tmp_path / "empty")
    num_rows = 450_000
    literal_columns = {
        "src": F.lit("EC"),
        "mandt": F.lit("300"),
        "fkdat": F.lit("20230410"),
        "posnr": F.lit("10"),
    }
    sales = spark.range(0, num_rows, 1, 8).withColumns(
        literal_columns
        | {
            "vbeln": F.col("id").cast("string"),
            "kunrg": skewed_key(),
            "matnr": skewed_key(),
        }
    )
    for name, schema in SCHEMAS.items():
        if name.startswith("billing_"):
            align_to_schema(
                sales.select(*set(sales.columns) & set(schema.names)), schema
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            (tmp_path / f"{name}.parquet").symlink_to(f"{raw_dir}/{name}.parquet")
    with measured_work(spark) as metrics:
        fact = ec_sales_fact(SalesInputs.from_raw(spark, str(tmp_path), "EC"))
        assert (
            fact.agg(F.count(F.hash("customer_id", "brand") % 2)).first()[0] == num_rows
        )
    assert metrics["largest_task"] < num_rows / 5


def test_stock_movements_write_splits_skewed_date_across_tasks(
    spark, tmp_path, many_tasks
):
    day = F.date_from_unix_date(skewed_key().cast("int") % 30)
    movements = (
        spark.range(0, 90_000, 1, 32)
        .select(F.lit("EC"), day, F.lit("A"))
        .toDF("src", "posted_on", "matnr")
    )
    with measured_work(spark) as metrics:
        Mart(spark, str(tmp_path)).table("stock_movements").overwrite(movements)
    assert metrics["largest_task"] < 90_000 / 5


def test_payment_matching_splits_skewed_ticket_within_one_hour(spark, many_tasks):
    num_rows = 450_000
    event_time = F.timestamp_micros(F.col("id") % 1000 * 3_000_000)
    orders = spark.range(0, num_rows, 1, 8).select(
        F.col("id").cast("string"), skewed_key(), event_time
    )
    payments = orders.sample(0.01, seed=1).toDF(
        "transaction_id", "ticket_number", "created"
    )
    with measured_work(spark) as metrics:
        match_payments(
            orders.toDF("code", "ticket_number", "created_ts"), payments
        ).agg(F.sum("payments")).first()
    assert metrics["largest_task"] < num_rows / 5


def test_recommendation_ranking_scales_beyond_configured_shuffle_partitions(
    spark, configure, without_broadcast, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("tillhouse.session.ROWS_PER_PARTITION", 10_000, raising=False)
    num_buyers = 5000
    columns = ("src", "kunag", "matnr", "shelf", "invoices")
    sales = (
        spark.range(num_buyers)
        .select(F.lit("EC"), "id", F.col("id") % 50, F.lit("A"), F.lit(1))
        .toDF(*columns)
    )
    with measured_work(spark) as metrics:
        assert recommend(sales, sales, 10).count() == 10 * num_buyers
    assert metrics["largest_task"] < 15_000


def test_recommend_splits_skewed_buyer_and_returns_unpurchased_products(
    spark, many_tasks
):
    num_products = 120_000
    columns = ("src", "kunag", "matnr", "shelf", "invoices")
    buyer = (F.col("id") >= num_products - 3).cast("int")
    sales = (
        spark.range(num_products)
        .select(F.lit("EC"), buyer, "id", F.lit("A"), F.lit(1))
        .toDF(*columns)
    )
    with measured_work(spark) as metrics:
        recommendations = {
            (row.kunag, row.place): row.matnr
            for row in recommend(sales, sales, 2).collect()
        }
    assert recommendations == {
        (0, 1): num_products - 3,
        (0, 2): num_products - 2,
        (1, 1): 0,
        (1, 2): 1,
    }
    assert metrics["largest_task"] < num_products


def test_incremental_inputs_do_not_rescan_history(spark, tmp_path, without_broadcast):
    raw = RawTables(spark, write_order_history(tmp_path, "EC", 1000))
    changed_lines = raw.live("billing_lines").filter(
        F.col("vbeln").isin("B000000", "B000500", "B001100")
    )
    inputs = SalesInputs(
        raw, ("EC",), DateWindow(date(2020, 1, 1), APRIL.end), only=changed_lines
    )
    items, headers = inputs.items, inputs.headers
    with measured_work(spark) as metrics:
        assert len(items.collect()) == len(headers.collect()) == 3
    assert metrics["read"] == 6
