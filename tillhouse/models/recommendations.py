"""Product recommendations for identified customers, based on popularity and activity affinity.

Products are grouped into categories (the `shelf` column): one per activity, plus a general category with
all products. A customer's next purchase is assumed to come from a category they have bought from or from
the general one, and within a category to follow the distribution of all customers' invoices. A product's
score is the probability of being that purchase. The strength of activity affinity is estimated across
all customers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import UNDEFINED_LABEL
from tillhouse.operators.joins import as_master, lookup
from tillhouse.operators.ordered import explode_sequence, with_running_totals
from tillhouse.operators.picks import first_per_key, top_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.operators.skew import hot_keys
from tillhouse.sales.costs import GOODS_GROUPS
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.parties import filter_identified_buyers
from tillhouse.session import estimate_partition_count
from tillhouse.sources.documents import join_billing_lines, read_invoice_headers
from tillhouse.storage.scratch import materialize, materialize_and_count

# Activities are upper-cased, so they can't collide with this name.
GENERAL_CATEGORY = "best sellers"

CUSTOMER = ("kunag", "src")
CATEGORY_KEY = ("shelf", "src")

# This many top-ranked products per category cover the candidates of nearly every customer.
TOP_RANKS = 256


def _rank_products_by_category(sales: DataFrame) -> DataFrame:
    """Compute each product's rank and sales share in its activity's category and in the general category."""
    products = sales.groupBy("matnr", *CATEGORY_KEY).agg(
        F.sum("invoices").alias("sales")
    )
    categorized = materialize(
        products.withColumn(
            "shelf", F.explode(F.array("shelf", F.lit(GENERAL_CATEGORY)))
        )
    )
    ranked = with_running_totals(
        categorized,
        CATEGORY_KEY,
        [F.desc("sales"), "matnr"],
        {"sales": "sales", "rank": F.lit(1)},
    )
    share = safe_divide("sales", "total_sales").alias("share")
    return materialize(
        ranked.select(
            *CATEGORY_KEY, "matnr", F.col("running_rank").alias("rank"), share, "sales"
        )
    )


def _activity_mix(rankings: DataFrame) -> DataFrame:
    """Compute each activity's share of sales within its source."""
    activity_sales = (
        rankings.filter(F.col("shelf") != GENERAL_CATEGORY)
        .groupBy(*CATEGORY_KEY)
        .agg(F.sum("sales").alias("sales"))
    )
    source_sales = activity_sales.groupBy("src").agg(F.sum("sales").alias("all_sales"))
    return materialize(
        lookup(activity_sales, source_sales, ["src"]).select(
            *CATEGORY_KEY, safe_divide("sales", "all_sales").alias("mix")
        )
    )


def _estimate_activity_affinity(customers: DataFrame, mix: DataFrame) -> float:
    """Estimate the chance-corrected rate at which two purchases by a customer share an activity, clipped to [0, 0.99]."""
    expected_agreement = mix.groupBy("src").agg(
        F.sum(F.col("mix") ** 2).alias("chance")
    )
    observed_agreement = safe_divide(
        "alike_pairs", F.col("products") * (F.col("products") - 1)
    )
    kappa = safe_divide(observed_agreement - F.col("chance"), 1 - F.col("chance"))
    affinity = (
        lookup(customers, expected_agreement, ["src"])
        .agg(F.round(F.avg(kappa), 4))
        .first()[0]
    )
    return min(0.99, max(0.0, affinity or 0.0))


def _customer_category_affinities(purchases: DataFrame, mix: DataFrame) -> DataFrame:
    """Compute the next-purchase probability and number of purchased products per customer and category."""
    category_count = F.col("owned")
    total_count = F.col("products")
    activities = materialize(
        purchases.groupBy(*CUSTOMER, "shelf").agg(F.count("*").alias("owned"))
    )
    customers = activities.groupBy(*CUSTOMER).agg(
        F.sum(category_count).alias("products"),
        F.sum(category_count * (category_count - 1)).alias("alike_pairs"),
    )
    # The more a customer has bought, the more weight their own activity mix gets relative to the overall mix.
    affinity = _estimate_activity_affinity(customers, mix)
    weight = affinity * total_count / (1 + affinity * (total_count - 1))
    customer_activities = lookup(
        lookup(activities, customers, CUSTOMER), mix, CATEGORY_KEY
    )
    return union_by_name(
        customer_activities.withColumn(
            "chance",
            weight * category_count / total_count + (1 - weight) * F.col("mix"),
        ),
        customers.withColumns(
            {
                "shelf": F.lit(GENERAL_CATEGORY),
                "owned": total_count,
                "chance": 1 - weight,
            }
        ),
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, count: int, partitions: int
) -> DataFrame:
    """Score the top products in each of a customer's categories: `count` more than they have purchased there.

    Shuffling by rank would be heavily skewed towards the first few ranks, so the top-ranked products are broadcast.
    """
    rank = F.col("rank")
    max_rank = F.col("owned") + count
    top_products = as_master(materialize(rankings.filter(rank <= TOP_RANKS)))
    head_ranks = explode_sequence(
        affinities.repartition(partitions, *CUSTOMER),
        F.least(max_rank, F.lit(TOP_RANKS)),
        "rank",
    )
    tail_ranks = explode_sequence(
        affinities.filter(max_rank > TOP_RANKS), max_rank, "rank"
    ).filter(rank > TOP_RANKS)
    candidates = union_by_name(
        lookup(head_ranks, top_products, ["rank", *CATEGORY_KEY], how="inner"),
        lookup(tail_ranks, rankings, ["rank", *CATEGORY_KEY], how="inner"),
    )
    score = F.col("chance") * F.col("share")
    return candidates.select(
        *CUSTOMER, "matnr", score.alias("score"), F.col("shelf").alias("reason")
    )


def _top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, count: int, partitions: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased candidates. Hot customer keys are first salted by product."""
    combined = union_by_name(candidates, purchases.select(*CUSTOMER, "matnr"))
    group_keys = CUSTOMER
    order = [F.desc("score"), "matnr"]
    if (hot_customers := hot_keys(purchases.select("kunag"))) is not None:
        salt = F.pmod(F.hash("matnr"), F.coalesce("_lanes", F.lit(1)))
        combined = lookup(combined, hot_customers, {"_hot": "kunag"}).withColumn(
            "_lane", salt
        )
        group_keys = (*CUSTOMER, "_lane")
    combined = combined.repartition(partitions, *group_keys)
    # Purchases have a null score and sort first, so deduplication drops every candidate for a purchased product.
    deduplicated = first_per_key(
        combined,
        [*group_keys, "matnr"],
        [F.desc_nulls_first("score"), F.desc("reason")],
    )
    top_candidates = top_per_key(
        deduplicated.filter(F.isnotnull("score")), group_keys, order, count
    )
    if hot_customers is None:
        return top_candidates
    return top_per_key(
        top_candidates.repartition(partitions, *CUSTOMER), CUSTOMER, order, count
    )


def recommend(sales: DataFrame, purchases: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased products for each customer in `purchases`, with the category as the reason.

    Both DataFrames have one row per src, kunag and matnr, with its category (`shelf`) and invoice count.
    Customers are never cross joined with the full catalog: in any category, only the first `count`
    products that they haven't purchased can be among their top recommendations.
    """
    rankings = _rank_products_by_category(sales)
    purchases, purchase_count = materialize_and_count(purchases)
    affinities, affinity_count = materialize_and_count(
        _customer_category_affinities(purchases, _activity_mix(rankings))
    )
    # Each purchase contributes three rows: itself, a candidate from its activity and one from the general category.
    partitions = estimate_partition_count(
        sales.sparkSession, 3 * purchase_count + count * affinity_count
    )
    recommendations = _top_unpurchased(
        _generate_candidates(affinities, rankings, count, partitions),
        purchases,
        count,
        partitions,
    )
    return recommendations.select("src", "kunag", "place", "matnr", "score", "reason")


def product_recommendations(
    spark: SparkSession, raw_dir: str, count: int = 10, until: date = date.max
) -> DataFrame:
    """Recommend up to `count` catalog goods to each identified buyer of goods, using invoices through `until`."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    invoices = read_invoice_headers(inputs.raw).filter(
        F.isnull("sale_date") | (F.col("sale_date") <= date_literal(until))
    )
    category = F.coalesce(F.upper(F.trim("activity")), F.lit(UNDEFINED_LABEL)).alias(
        "shelf"
    )
    goods = inputs.products.filter(F.col("product_group").isin(*GOODS_GROUPS)).select(
        "matnr", "src", category
    )
    partitions = estimate_partition_count(
        spark, inputs.raw.read("billing_lines").count()
    )
    sales = materialize(
        join_billing_lines(
            inputs.raw.live("billing_lines"), invoices, partitions=partitions
        )
        .select("vbeln", *CUSTOMER, "matnr")
        .distinct()
        .groupBy(*CUSTOMER, "matnr")
        .agg(F.count("*").alias("invoices"))
        .transform(lookup, goods, ["matnr", "src"], how="inner")
    )
    return recommend(
        sales, filter_identified_buyers(sales, inputs.raw, spread="matnr"), count
    )
