"""Product sales reports: margins, best sellers, ABC classification, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, QUANTITY_TYPE, safe_divide, total
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.picks import top_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.costs import sales_at_real_cost
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.measures import dated_sales
from tillhouse.sources.documents import (
    CREDIT_NOTE,
    DOCUMENT_KEY,
    INVOICE,
    join_billing_lines,
    billed_units,
    billing_headers,
    read_invoice_headers,
)
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of sales.
ABC_LIMITS = {"A": 80, "B": 95}


def margin_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Roll up net sales, real cost and margin by year, product group and brand, with subtotals.

    `depth` is the number of those levels a row is grouped by, which distinguishes subtotals from actual nulls.
    Sales are pre-aggregated by product before joining the product master, and by brand before the rollup.
    """
    inputs = SalesInputs.from_raw(spark, raw_dir)
    group_keys = ["src", "waerk"]
    levels = ["sale_year", "product_group", "brand"]
    sum_exprs = [
        F.sum(name).cast(MONEY_TYPE).alias(name) for name in ("net", "real_cost")
    ]
    lines_df = sales_at_real_cost(
        inputs, inputs.headers.filter(F.isnotnull("sale_date"))
    ).filter(F.isnotnull("net"))
    product_sales_df = lines_df.groupBy(
        *group_keys, F.year("sale_date").alias("sale_year"), "matnr"
    ).agg(*sum_exprs)
    brand_sales_df = (
        lookup(product_sales_df, inputs.products, ["matnr", "src"])
        .groupBy(*group_keys, *levels)
        .agg(*sum_exprs)
    )
    grouping_sets = [group_keys + levels[:depth] for depth in range(len(levels) + 1)]
    depth = len(levels) - sum(F.grouping(level).cast("int") for level in levels)
    rollup_df = brand_sales_df.groupingSets(grouping_sets, *group_keys, *levels).agg(
        depth.alias("depth"), *sum_exprs
    )
    margin = F.col("net") - F.col("real_cost")
    return rollup_df.select(
        *group_keys,
        "depth",
        *levels,
        "net",
        "real_cost",
        margin.cast(MONEY_TYPE).alias("margin"),
        safe_divide(margin, "net").alias("margin_rate"),
    )


def top_products_per_store(
    spark: SparkSession, raw_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products per centre and year by units net of returns, with their share of total units."""
    group_keys = ["src", "werks", "sale_year"]
    lines_df = dated_sales(SalesInputs.from_raw(spark, raw_dir)).filter(
        F.isnotnull("werks") & is_non_empty("matnr")
    )
    product_sales_df = (
        lines_df.withColumn("sale_year", F.year("sale_date"))
        .groupBy(*group_keys, "matnr")
        .agg(total("qty", QUANTITY_TYPE).alias("qty"))
    )
    positive_sales_df = materialize(product_sales_df.filter(F.col("qty") > 0))
    top_products_df = top_per_key(
        positive_sales_df, group_keys, [F.desc("qty"), "matnr"], count
    )
    totals_df = positive_sales_df.groupBy(*group_keys).agg(
        F.sum("qty").alias("all_qty")
    )
    return lookup(top_products_df, totals_df, group_keys).select(
        *group_keys,
        "place",
        "matnr",
        "qty",
        safe_divide("qty", "all_qty").alias("share"),
    )


def product_abc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank products by net sales within each source and currency, and assign ABC classes by cumulative share."""
    group_keys = ["src", "waerk"]
    lines_df = dated_sales(SalesInputs.from_raw(spark, raw_dir)).filter(
        F.isnotnull("waerk") & is_non_empty("matnr")
    )
    product_sales_df = materialize(
        lines_df.groupBy(*group_keys, "matnr")
        .agg(total("net").alias("net"))
        .filter(F.col("net") > 0)
    )
    ranked_df = with_running_totals(
        product_sales_df,
        group_keys,
        [F.desc("net"), "matnr"],
        {"net": "net", "count": F.lit(1)},
    )
    preceding_net = F.col("running_net") - F.col("net")
    class_exprs = (
        F.when(preceding_net * 100 < F.col("total_net") * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked_df.select(
        *product_sales_df.columns,
        F.col("running_count").alias("place"),
        safe_divide("running_net", "total_net").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def product_return_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute invoiced and credited units, return rate and mean days from invoice to credit note per product."""
    raw = RawTables(spark, raw_dir)
    invoices_df = read_invoice_headers(raw)
    invoice_dates_df = invoices_df.select(
        *DOCUMENT_KEY, F.col("sale_date").alias("invoiced_on")
    )
    credit_notes_df = billing_headers(raw).filter(F.col("vbtyp") == CREDIT_NOTE)
    returns_df = lookup(
        credit_notes_df, invoice_dates_df, {"vbeln": "sfakn", "src": "src"}, how="inner"
    )
    lines_df = join_billing_lines(
        raw.live("billing_lines").filter(is_non_empty("matnr")),
        union_by_name(invoices_df, returns_df),
    )
    units_sold = total(F.when(F.col("vbtyp") == INVOICE, billed_units()), QUANTITY_TYPE)
    units_returned = total(
        F.when(F.col("vbtyp") == CREDIT_NOTE, billed_units()), QUANTITY_TYPE
    )
    return lines_df.groupBy("src", "matnr").agg(
        units_sold.alias("sold"),
        units_returned.alias("returned"),
        safe_divide(units_returned, units_sold).alias("return_rate"),
        F.avg(F.datediff("sale_date", "invoiced_on")).alias("mean_days"),
    )


def get_basket_items(raw: RawTables, invoices_df: DataFrame) -> DataFrame:
    """Return one row per invoice and product, with columns src, basket and item."""
    lines_df = join_billing_lines(
        raw.live("billing_lines").filter(is_non_empty("matnr")), invoices_df
    )
    return lines_df.select(
        "src", F.col("vbeln").alias("basket"), F.col("matnr").alias("item")
    ).distinct()


def basket_pairs(spark: SparkSession, raw_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur on at least `min_baskets` invoices. Lift above 1 means more often than chance."""
    raw = RawTables(spark, raw_dir)
    basket_items_df = materialize(get_basket_items(raw, read_invoice_headers(raw)))
    basket_counts_df = basket_items_df.groupBy("src").agg(
        F.count_distinct("basket").alias("all_baskets")
    )
    lift = safe_divide("together", "baskets_a") * safe_divide(
        "all_baskets", "baskets_b"
    )
    return lookup(
        frequent_pairs(basket_items_df, ["src"], min_baskets),
        materialize(basket_counts_df),
        ["src"],
    ).select(
        "src",
        F.col("item_a").alias("matnr_a"),
        F.col("item_b").alias("matnr_b"),
        "together",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )
