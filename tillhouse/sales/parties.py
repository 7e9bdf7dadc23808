"""Resolve customers and sellers. People are identified by their encrypted tax id; nothing is decrypted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import flag_members, lookup, materialize_dimension
from tillhouse.operators.skew import hot_keys
from tillhouse.orders.sellers import get_order_sellers
from tillhouse.sales.inputs import SalesInputs
from tillhouse.settings import EC
from tillhouse.sources.documents import DOCUMENT_KEY, LINE_KEY
from tillhouse.sources.raw import RawTables

# Account group of the shared accounts used for anonymous customers.
ANONYMOUS_GROUP = "ZCDT"


def with_ec_customer(headers: DataFrame, raw: RawTables) -> DataFrame:
    """Add payer and customer_id to EC headers.

    Use the tax id entered at the POS if it matches a registered customer, otherwise the payer's tax id.
    Anonymous accounts are masked so that their sales aren't attributed to a single customer.
    """
    customers = raw.partners("CUSTOMER", EC)
    is_anonymous = F.col("ktokd").eqNullSafe(ANONYMOUS_GROUP)
    payers = customers.select(
        "partner_no",
        is_anonymous.alias("_anonymous"),
        F.col("tax_id").alias("_payer_tax_id"),
    )
    hot_payers = hot_keys(headers.select("kunrg"))
    headers = lookup(
        headers,
        payers,
        {"partner_no": "kunrg"},
        spread=DOCUMENT_KEY,
        hot=hot_payers,
        hashed=True,
    )
    headers = flag_members(
        headers,
        customers,
        {"tax_id": "till_tax_id"},
        "_registered",
        spread=DOCUMENT_KEY,
    )
    is_identified = ~F.col("_anonymous").eqNullSafe(True)
    tax_id = F.when(F.col("_registered"), F.col("till_tax_id")).when(
        is_identified, F.col("_payer_tax_id")
    )
    party_cols = {"payer": F.when(is_identified, F.col("kunrg")), "customer_id": tax_id}
    return headers.withColumns(party_cols).drop(
        "_anonymous", "_payer_tax_id", "_registered"
    )


def with_buyer(
    documents: DataFrame, inputs: SalesInputs, partner_col: str
) -> DataFrame:
    """Add customer_id by looking up the partner number in `partner_col`."""
    customers = inputs.raw.partners("CUSTOMER", *inputs.sources)
    tax_ids = customers.select(
        "partner_no", "src", F.col("tax_id").alias("customer_id")
    )
    join_keys = {"partner_no": partner_col, "src": "src"}
    hot_buyers = hot_keys(documents.select(partner_col))
    return lookup(
        documents, tax_ids, join_keys, spread=DOCUMENT_KEY, hot=hot_buyers, hashed=True
    )


def with_order_seller(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add order_seller to EC lines: the minimum tax id among the sellers of the originating order."""
    order_sellers = get_order_sellers(inputs.order_items, inputs.raw)
    seller_per_order = order_sellers.groupBy("vbeln").agg(
        F.min("tax_id").alias("order_seller")
    )
    return lookup(
        lines, seller_per_order, {"vbeln": "aubel"}, spread=LINE_KEY, hashed=True
    )


def with_ec_seller(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add seller_id to EC lines: order_seller, falling back to the POS seller if they are a staff member."""
    staff = materialize_dimension(inputs.raw.partners("STAFF", EC).select("tax_id"))
    lines = flag_members(
        lines, staff, {"tax_id": "till_seller"}, "_on_staff", spread=LINE_KEY
    )
    seller_id = F.coalesce(
        "order_seller", F.when(F.col("_on_staff"), F.col("till_seller"))
    )
    return lines.withColumn("seller_id", seller_id).drop("_on_staff")


def with_hex_ids(df: DataFrame) -> DataFrame:
    """Hex-encode customer_id and seller_id for output. Tables store the ciphertext, which is decrypted on publish."""
    return df.withColumns(
        {
            name: F.hex(name)
            for name in ("customer_id", "seller_id")
            if name in df.columns
        }
    )


def filter_identified_buyers(
    df: DataFrame, raw: RawTables, spread: str = "vbeln"
) -> DataFrame:
    """Keep rows whose buyer (kunag) is a registered customer rather than an anonymous account.

    `spread` is the column used to distribute rows with a hot join key across partitions.
    """
    customers = raw.partners("CUSTOMER").filter(
        ~F.col("ktokd").eqNullSafe(ANONYMOUS_GROUP)
    )
    join_keys = {"partner_no": "kunag", "src": "src"}
    hot_buyers = hot_keys(df.select("kunag"))
    return lookup(
        df,
        customers.select(*join_keys),
        join_keys,
        spread=[spread],
        hot=hot_buyers,
        how="inner",
    )


def sales_parties_ec(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the payer, customer and seller of each EC billing line."""
    inputs = SalesInputs.from_raw(spark, raw_dir, EC)
    lines = inputs.lines(
        with_ec_customer(inputs.headers, inputs.raw), by_order=[with_order_seller]
    )
    lines = with_hex_ids(with_ec_seller(lines, inputs))
    return lines.select("vbeln", "posnr", "payer", "customer_id", "seller_id")
