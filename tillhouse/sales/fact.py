"""Sales fact table: one row per EC or PE billing line, or two for a return whose billing and order dates differ."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.mart import Mart
from tillhouse.operators.shapes import align_to_schema, cast_columns, union_by_name
from tillhouse.sales import costs
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.labels import with_labels, with_product
from tillhouse.sales.measures import (
    with_ec_unit_figures,
    with_pe_unit_figures,
    with_signed_measures,
)
from tillhouse.sales.order_links import (
    book_returns,
    with_microsite,
    with_order,
    with_order_labels,
)
from tillhouse.sales.parties import (
    with_buyer,
    with_ec_customer,
    with_ec_seller,
    with_order_seller,
    with_hex_ids,
)
from tillhouse.sales.restatement import is_peru_usd_sale, restate
from tillhouse.sales.stores import with_ec_store, with_pe_store
from tillhouse.sales.wholesale import with_wholesale
from tillhouse.settings import EC, PE, RunSettings

INPUTS = (
    "billing_headers billing_lines order_lines ledger_lines cost_feeds web_orders products partners lookups"
).split()

_FIELDS = (
    ("src vbeln posnr", StringType()),
    ("return_flag", IntegerType()),
    ("sale_date booked_on order_date order_created_on", DateType()),
    ("fkart fiscal_no vtweg land1 country_name waerk", StringType()),
    (
        "werks lgort company centre_name centre_channel concept store_name store_type",
        StringType(),
    ),
    (
        "matnr product_name product_group group_name brand activity product_microsite",
        StringType(),
    ),
    ("customer_id seller_id", BinaryType()),
    (
        "order_no order_class order_status order_status_text order_werks order_centre_name",
        StringType(),
    ),
    ("web_code order_province order_district microsite", StringType()),
    (
        "rate qty net gross discounted tax invoice_value unit_value discount_rate",
        DoubleType(),
    ),
    (
        "cost unit_cost real_cost real_unit_cost margin web_cost web_unit_cost",
        DoubleType(),
    ),
    ("wholesale_qty wholesale_net wholesale_cost wholesale_real_cost", DoubleType()),
)
SCHEMA = StructType(
    [
        StructField(name, data_type)
        for names, data_type in _FIELDS
        for name in names.split()
    ]
)

# Amount columns converted by currency restatement. Margin and per-unit measures stay in the billing currency.
RESTATED_AMOUNTS = (
    "net gross discounted tax invoice_value cost real_cost web_cost wholesale_net wholesale_cost wholesale_real_cost"
).split()

# Fact table columns returned by each load.
EC_COLUMNS = (
    "vbeln posnr return_flag sale_date booked_on matnr waerk werks lgort centre_name store_type product_group "
    "brand customer_id seller_id order_no order_status microsite rate qty net tax invoice_value unit_value "
    "discount_rate cost unit_cost real_cost margin web_cost web_unit_cost"
).split()
PE_COLUMNS = (
    "vbeln posnr return_flag sale_date booked_on land1 matnr waerk werks lgort centre_name store_type "
    "product_group brand customer_id order_no order_status microsite rate qty net gross tax invoice_value "
    "cost real_cost margin web_cost wholesale_qty wholesale_net"
).split()
ORDER_COLUMNS = (
    "src vbeln posnr return_flag order_no order_created_on order_class order_status_text order_werks "
    "order_centre_name order_province order_district product_microsite real_unit_cost"
).split()


def as_fact_rows(lines: DataFrame) -> DataFrame:
    """Conform enriched lines to the fact schema. Decimal amounts are cast to double only at this step."""
    store_columns = {"werks": F.col("store_werks"), "lgort": F.col("store_lgort")}
    lines = lines.withColumns(store_columns).withColumnRenamed("xblnr", "fiscal_no")
    present_fields = [field for field in SCHEMA if field.name in lines.columns]
    measures = (
        field.name for field in present_fields if field.dataType == DoubleType()
    )
    return align_to_schema(
        cast_columns(
            lines.select(*(field.name for field in present_fields)), "double", *measures
        ),
        SCHEMA,
    )


def _break_codegen_stage(lines: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Otherwise the generated method is too large for the JVM to JIT-compile and runs several times slower.
    """
    return lines.coalesce(2**31 - 1)


def ec_sales_fact(inputs: SalesInputs) -> DataFrame:
    """Build the sales fact rows for the EC source."""
    headers = with_ec_customer(inputs.headers, inputs.raw)
    return (
        inputs.lines(
            headers,
            by_order=[
                costs.with_booked_cost,
                with_order_seller,
                with_order,
                with_order_labels,
            ],
        )
        .transform(with_ec_seller, inputs)
        .transform(with_signed_measures, inputs)
        .transform(with_ec_unit_figures)
        .transform(costs.with_real_cost)
        .transform(costs.with_ec_real_unit_cost)
        .transform(
            with_product,
            inputs,
            **costs.ec_fallback_costs(inputs),
            day_cost=costs.ec_day_cost(inputs)
        )
        .transform(_break_codegen_stage)
        .transform(with_ec_store, inputs)
        .transform(costs.with_ec_imputed_cost, inputs)
        .transform(_break_codegen_stage)
        .transform(costs.with_ec_web_cost)
        .transform(with_microsite)
        .transform(book_returns)
        .transform(with_labels, inputs)
        .transform(as_fact_rows)
    )


def pe_sales_fact(inputs: SalesInputs) -> DataFrame:
    """Build the sales fact rows for Peru and Bolivia, including currency restatement of Peru's USD sales."""
    headers = with_buyer(inputs.headers, inputs, "kunag")
    day_cost = costs.pe_day_cost(
        inputs, inputs.headers, inputs.order_items, inputs.is_narrow
    )
    return (
        inputs.lines(
            headers, by_order=[costs.with_booked_cost, with_order, with_order_labels]
        )
        .transform(with_signed_measures, inputs)
        .transform(costs.with_real_cost)
        .transform(with_wholesale)
        .transform(book_returns)
        .transform(
            with_product, inputs, **costs.pe_fallback_costs(inputs), day_cost=day_cost
        )
        .transform(_break_codegen_stage)
        .transform(with_pe_store, inputs)
        .transform(costs.with_pe_imputed_cost)
        .transform(costs.with_pe_web_cost)
        .transform(with_microsite)
        .transform(with_pe_unit_figures)
        .withColumnRenamed("discount_ratio", "discount_rate")
        .transform(_break_codegen_stage)
        .transform(with_labels, inputs)
        .transform(restate, RESTATED_AMOUNTS, is_peru_usd_sale())
        .transform(as_fact_rows)
    )


FACT_BUILDERS = {EC: ec_sales_fact, PE: pe_sales_fact}


def load_sales(mart: Mart, *sources: str) -> DataFrame:
    """Overwrite the sales fact rows for `sources` in the run window and return them with hex-encoded IDs.

    The sources are built concurrently and saved in a single write.
    """
    mart.raw.check(*INPUTS)
    build_tasks = {
        source: partial(FACT_BUILDERS[source], SalesInputs.from_mart(mart, source))
        for source in sources
    }
    fact_rows = union_by_name(*run_concurrently(mart.spark, build_tasks))
    return with_hex_ids(
        mart.load("sales_fact", fact_rows, *sources, window=mart.settings.window)
    )


def sales_fact_ec_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Reload EC sales for the run window into the sales fact table."""
    return load_sales(Mart(spark, raw_dir, mart_dir, settings), EC).select(*EC_COLUMNS)


def sales_fact_pe_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Reload Peru and Bolivia sales for the run window into the sales fact table."""
    return load_sales(Mart(spark, raw_dir, mart_dir, settings), PE).select(*PE_COLUMNS)


def sales_order_details(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Reload the sales fact table for the configured sources and window, and return each line's order attributes."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    return load_sales(mart, *mart.settings.sources).select(*ORDER_COLUMNS)
