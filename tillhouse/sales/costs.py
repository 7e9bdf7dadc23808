"""Cost measures for sales lines.

* real_cost is the cost booked by accounting. For web sales, it is only available in the ledger.
* cost is the billed cost, imputed through ordered fallback rules when the web shop bills without one.
* web_cost is the quantity valued at the web shop's daily unit cost.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, null_as_false
from tillhouse.functions.dates import (
    date_literal,
    erp_date_or_unset,
    format_erp_date,
    erp_date_in_window,
)
from tillhouse.functions.money import (
    PRECISE_MONEY_TYPE,
    MONEY_TYPE,
    null_as_zero,
    safe_divide,
)
from tillhouse.operators.joins import Series, as_master, flag_members, lookup
from tillhouse.operators.mutations import update_where
from tillhouse.operators.narrowing import KeyFilter
from tillhouse.operators.shapes import cast_columns
from tillhouse.sales.inputs import BOLIVIA, PERU, SalesInputs
from tillhouse.sales.labels import SERVICE_GROUP, with_product
from tillhouse.sales.measures import with_ec_unit_figures, with_signed_measures
from tillhouse.sales.parties import with_ec_seller, with_order_seller
from tillhouse.sales.stores import with_ec_store, with_pe_store
from tillhouse.settings import EC, PE
from tillhouse.sources.documents import CANCELLATION, LINE_KEY, WEB_CHANNEL
from tillhouse.stock.valuation import (
    EC_WEB_CENTRE,
    WEB_COST_START,
    compute_monthly_unit_costs,
    read_moving_average_prices,
    read_stock_snapshots,
)

# Account number prefix for cost of goods sold.
COST_ACCOUNT_PREFIX = "5"

# Product groups for physical goods; other groups have no cost.
GOODS_GROUPS = ("R", "C", "A")

# Sentinel for a cost pending imputation, and the first sale date eligible for EC imputation.
PENDING = -1
EC_IMPUTATION_START = date(2020, 9, 28)

# Centres whose moving average prices are the fallback for missing costs in Peru and Bolivia.
PE_PRICE_CENTRES = ("ETR1", "ETB1")


def with_booked_cost(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add booked_cost, the cost of goods posted to the ledger for the billed order line.

    The ledger may repeat a cost in another item, so postings are deduplicated by account and amount.
    """
    join_keys = {
        "vbel2": "vgbel",
        "posn2": "vgpos",
        "matnr": "matnr",
        "werks": "werks",
        "src": "src",
    }
    postings = inputs.raw.live("ledger_lines", *inputs.sources).filter(
        F.col("hkont").startswith(COST_ACCOUNT_PREFIX)
    )
    postings = inputs.of_named_orders(postings, "vbel2")
    booked_costs = (
        postings.select(*join_keys, "hkont", "dmbtr")
        .distinct()
        .groupBy(*join_keys)
        .agg(F.sum("dmbtr").alias("booked_cost"))
    )
    return lookup(lines, booked_costs, join_keys, spread=LINE_KEY, hashed=True)


def with_real_cost(lines: DataFrame) -> DataFrame:
    """Add real_cost and margin. Requires signed measures and booked_cost; must run before cost is imputed."""
    signed_cost = F.when(
        F.col("vbtyp") == CANCELLATION, -F.col("booked_cost")
    ).otherwise(F.col("booked_cost"))
    real_cost = null_as_zero(
        F.when(F.col("vtweg") == WEB_CHANNEL, signed_cost).otherwise(F.col("cost"))
    )
    return lines.withColumns(
        {"real_cost": real_cost, "margin": F.col("net") - real_cost}
    )


def with_ec_real_unit_cost(lines: DataFrame) -> DataFrame:
    """Add real_unit_cost to EC lines. Requires real_cost and unit_cost; must run before unit_cost is imputed."""
    real_unit_cost = F.when(
        F.col("vtweg") == WEB_CHANNEL, safe_divide("real_cost", "fkimg")
    ).otherwise(F.col("unit_cost"))
    return lines.withColumn("real_unit_cost", null_as_zero(real_unit_cost))


def sales_at_real_cost(
    inputs: SalesInputs, headers: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated sales lines with header columns, signed measures, real cost and margin."""
    return with_real_cost(
        with_signed_measures(inputs.lines(headers, by_order=[with_booked_cost]), inputs)
    )


def ec_fallback_costs(inputs: SalesInputs) -> dict[str, Series]:
    """Return the per-product fallbacks for EC: monthly stock cost and the web centre's moving average price."""
    month_window = inputs.window and inputs.window.whole_months()
    stock_costs = compute_monthly_unit_costs(
        read_stock_snapshots(inputs.raw, month_window)
    ).withColumn("src", F.lit(EC))
    grouped_prices = read_moving_average_prices(
        inputs.raw, EC, [EC_WEB_CENTRE]
    ).groupBy("src", "matnr", "werks")
    return {
        "stock_cost": Series(
            stock_costs, "month_end", "unit_cost", at=F.last_day("sale_date")
        ),
        "moving_price": Series(
            grouped_prices.agg(F.max("amount").alias("price")),
            "werks",
            "price",
            at=F.lit(EC_WEB_CENTRE),
        ),
    }


def pe_fallback_costs(inputs: SalesInputs) -> dict[str, Series]:
    """Return the per-product fallback for PE: the highest moving average price at each country's price centres."""
    prices = lookup(
        read_moving_average_prices(inputs.raw, PE, PE_PRICE_CENTRES),
        inputs.centres,
        ["werks", "src"],
    )
    max_prices = prices.groupBy("src", "matnr", "centre_country").agg(
        F.max("amount").alias("price")
    )
    return {"moving_price": Series(max_prices, "centre_country", "price", at="land1")}


def ec_day_cost(inputs: SalesInputs) -> Series:
    """Return the daily web unit cost of each EC product, looked up by sale date."""
    window_filter = inputs.window and (
        lambda feeds: feeds.filter(erp_date_in_window("fecha", inputs.window))
    )
    costs = inputs.web_costs(window_filter).filter(
        F.col("cost_date") >= date_literal(WEB_COST_START)
    )
    return Series(costs, "cost_date", "reprocess_cost", at="sale_date")


def pe_day_cost(
    inputs: SalesInputs, sales: DataFrame, orders: DataFrame, prefilter: bool = True
) -> Series:
    """Return the daily web unit cost of each PE product, looked up by country and booking date.

    Booking dates are sale dates in `sales` or order dates in `orders`. With `prefilter`, only those dates are read.
    """

    def country_date_key(date_col: str) -> Column:
        # Encode country and date as one integer, which is much faster to look up than a composite key.
        return F.unix_date(date_col) * 2 + (F.col("land1") == BOLIVIA).cast("int")

    booking_dates = sales.select("sale_date").union(
        orders.select(erp_date_or_unset("bstdk"))
    )
    date_filter = KeyFilter(booking_dates.select(format_erp_date("sale_date")))
    costs = inputs.web_costs(
        lambda feeds: date_filter.narrow(feeds, "fecha") if prefilter else feeds
    )
    costs = costs.filter(F.col("land1").isin(PERU, BOLIVIA))
    return Series(
        costs,
        country_date_key("cost_date"),
        "reprocess_cost",
        at=country_date_key("booked_on"),
    )


def _at_web_centre() -> Column:
    return F.col("centre_channel") == WEB_CHANNEL


def with_ec_imputed_cost(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Impute cost and unit_cost for EC lines. Requires unit measures and store, seller and fallback cost columns.

    Billed costs are unreliable for web storage locations, meaning any storage code used by a web centre,
    regardless of the line's own centre. These costs are reset to PENDING, then the rules are applied in order,
    each to the output of the previous one, so MOVING_PRICE can overwrite the zeros set by NO_GOODS.
    `cost_basis` records the last rule that matched.
    """
    web_storage = inputs.stores.join(
        inputs.centres.filter(_at_web_centre()), ["src", "werks"], "left_semi"
    )
    lines = flag_members(
        lines, as_master(web_storage), {"lgort": "store_lgort"}, "_in_web_storage"
    )

    qty = F.col("qty")
    stock_cost = F.col("stock_cost")
    price = F.col("moving_price")
    is_pending = F.col("cost") == PENDING
    in_web_storage = F.col("_in_web_storage")
    has_product_and_seller = all_not_null("known_product", "seller_id")
    needs_price = F.col("unit_cost").isin(PENDING, 0) & (
        F.col("store_werks") == EC_WEB_CENTRE
    )
    rules = {
        "NO_GOODS": (
            is_pending & ((qty == 0) | ~F.col("grp").isin(*GOODS_GROUPS)),
            0,
            0,
        ),
        "STOCK_COST": (
            is_pending & has_product_and_seller & stock_cost.isNotNull(),
            F.round(qty * stock_cost, 7),
            F.when(qty > 0, stock_cost).otherwise(-stock_cost),
        ),
        "MOVING_PRICE": (
            needs_price & has_product_and_seller & price.isNotNull(),
            F.coalesce(qty * price, "cost"),
            price,
        ),
        "NOT_FOUND": (
            is_pending & in_web_storage & (F.col("unit_cost") == PENDING),
            0,
            0,
        ),
    }
    lines = lines.withColumn(
        "cost_basis", F.when(in_web_storage, "PENDING").otherwise("BILLED")
    )
    lines = update_where(lines, in_web_storage, {"cost": PENDING, "unit_cost": PENDING})
    is_imputable = F.col("sale_date") >= date_literal(EC_IMPUTATION_START)
    for basis, (condition, cost, unit_cost) in rules.items():
        lines = update_where(
            lines,
            is_imputable & condition,
            {"cost": cost, "unit_cost": unit_cost, "cost_basis": basis},
        )
    return cast_columns(lines, PRECISE_MONEY_TYPE, "cost", "unit_cost").drop(
        "_in_web_storage"
    )


def with_pe_imputed_cost(lines: DataFrame) -> DataFrame:
    """Impute cost for signed PE lines, using zero for web centres. Requires store and fallback cost columns."""
    cost, qty = F.col("cost"), F.col("qty")
    is_complete = all_not_null(
        "known_product", "store_werks", "store_lgort", "sale_date", "waerk", "kunag"
    )
    imputed_cost = (
        F.when(_at_web_centre(), 0)
        .when(
            is_complete & cost.isin(PENDING, 0) & F.isnotnull("moving_price"),
            qty * F.col("moving_price"),
        )
        .when(
            is_complete
            & (cost == PENDING)
            & ((qty == 0) | ~F.col("grp1").isin(*GOODS_GROUPS)),
            0,
        )
        .otherwise(cost)
    )
    return lines.withColumn("cost", imputed_cost.cast(PRECISE_MONEY_TYPE))


def with_ec_web_cost(lines: DataFrame) -> DataFrame:
    """Add web costs to imputed EC lines, using day_cost for web centres and the standard cost elsewhere."""
    qty, day_cost = F.col("qty"), F.col("day_cost")
    in_web_cost_period = null_as_false(
        F.col("sale_date") >= date_literal(WEB_COST_START)
    )
    is_zero_cost = in_web_cost_period & ((qty == 0) | (F.col("grp") == SERVICE_GROUP))
    use_day_cost = in_web_cost_period & _at_web_centre()
    web_cost = (
        F.when(is_zero_cost, 0)
        .when(use_day_cost, day_cost * qty)
        .otherwise(F.col("cost"))
    )
    web_unit_cost = (
        F.when(is_zero_cost, 0)
        .when(use_day_cost & (qty > 0), day_cost)
        .when(use_day_cost & (qty < 0), -day_cost)
        .otherwise(F.col("unit_cost"))
    )
    return lines.withColumns(
        {
            "web_cost": web_cost.cast(PRECISE_MONEY_TYPE),
            "web_unit_cost": web_unit_cost.cast(PRECISE_MONEY_TYPE),
        }
    )


def with_pe_web_cost(lines: DataFrame) -> DataFrame:
    """Add web_cost to signed PE lines as qty * day_cost, or zero before WEB_COST_START."""
    in_web_cost_period = F.col("sale_date") >= date_literal(WEB_COST_START)
    web_cost = F.when(in_web_cost_period, F.col("qty") * F.col("day_cost")).otherwise(0)
    return lines.withColumn("web_cost", web_cost.cast(PRECISE_MONEY_TYPE))


def imputed_ec_sales(inputs: SalesInputs, **extra_series: Series) -> DataFrame:
    """Return EC sales lines with imputed costs, applying all prerequisite transformations."""
    return (
        inputs.lines(by_order=[with_order_seller])
        .transform(with_ec_seller, inputs)
        .transform(with_signed_measures, inputs)
        .transform(with_ec_unit_figures)
        .transform(with_product, inputs, **ec_fallback_costs(inputs), **extra_series)
        .transform(with_ec_store, inputs)
        .transform(with_ec_imputed_cost, inputs)
    )


def ledger_real_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the real cost and margin for each billing line."""
    lines = cast_columns(
        sales_at_real_cost(SalesInputs.from_raw(spark, raw_dir)),
        MONEY_TYPE,
        "real_cost",
        "margin",
    )
    return lines.select("src", "vbeln", "posnr", "real_cost", "margin")


def cost_cascade_ec(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the cost and unit cost for each EC billing line after imputation."""
    return imputed_ec_sales(SalesInputs.from_raw(spark, raw_dir, EC)).select(
        "vbeln", "posnr", "cost", "unit_cost"
    )


def cost_cascade_pe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the cost for each billing line in Peru and Bolivia after imputation."""
    inputs = SalesInputs.from_raw(spark, raw_dir, PE)
    lines = with_signed_measures(
        with_product(inputs.lines(), inputs, **pe_fallback_costs(inputs)), inputs
    )
    return with_pe_imputed_cost(with_pe_store(lines, inputs)).select(
        "vbeln", "posnr", "cost"
    )


def web_cost_ec(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return web costs for each EC billing line: the daily web cost for web centres, otherwise the standard cost."""
    inputs = SalesInputs.from_raw(spark, raw_dir, EC)
    lines = with_ec_web_cost(imputed_ec_sales(inputs, day_cost=ec_day_cost(inputs)))
    return lines.select("vbeln", "posnr", "web_cost", "web_unit_cost")
