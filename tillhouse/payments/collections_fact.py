"""The collections fact table, built from cleaned and enriched card gateway reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import format_time_at_offset, utc_date
from tillhouse.functions.money import parse_amount
from tillhouse.functions.text import NULL_TEXT, UNDEFINED_CODE, null_if, null_if_blank
from tillhouse.mart import LEGACY_ERP, Mart
from tillhouse.operators.joins import lookup, lookup_roles, materialize_dimension
from tillhouse.operators.shapes import cast_columns
from tillhouse.settings import EC, LOCAL_OFFSET_HOURS, SAMPLE_KEY, RunSettings
from tillhouse.sources.raw import RawTables

# This gateway's feed identifier in the collections fact table, and Ecuador's VAT rate in percent.
GATEWAY_FEED = "CARD_GATEWAY"
TAX_PERCENT = 12

PAYMENT_METHOD_KEY = ("card_mask", "card_type", "brand")
COLUMNS = (
    "order_key ticket pay_date pay_time transaction_type transaction_status response_text ip card_mask "
    "card_type brand bank land1 currency net total ice tax_percent"
).split()


def with_card_details(reports: DataFrame, cipher: Cipher) -> DataFrame:
    """Add cleaned card_mask, card_type, brand and bank columns to the reports.

    Decryption is slow and card types and banks have low cardinality, so each distinct value is decrypted once.
    """
    ciphertexts = reports.select(
        F.explode(F.array("card_type", "issuing_bank")).alias("value")
    ).distinct()
    decrypted = materialize_dimension(ciphertexts).withColumn(
        "text", cipher.decrypt("value")
    )
    return lookup_roles(
        reports, decrypted, "value", {"type": "card_type", "bank": "issuing_bank"}
    ).withColumns(
        {
            "card_mask": F.col("masked_credit_card"),
            "card_type": null_if_blank("type_text"),
            "brand": null_if_blank("payment_brand"),
            "bank": null_if("bank_text", NULL_TEXT),
        }
    )


def build_payment_methods(enriched_reports: DataFrame) -> DataFrame:
    """Return one issuing bank per card mask, card type and brand, taking the maximum when reports conflict."""
    return enriched_reports.groupBy(*PAYMENT_METHOD_KEY).agg(
        F.max("bank").alias("bank")
    )


def build_collections_fact(raw: RawTables, cipher: Cipher) -> DataFrame:
    """Build one fact row per distinct cleaned report.

    Note that pay_time is in local time, while pay_date is the UTC date.
    """
    reports = with_card_details(raw.read("card_payments"), cipher)
    currencies = raw.lookup("label", EC).filter(F.col("domname") == "WAERS")
    country = (
        raw.lookup_rows("country", EC)
        .filter(F.col("land1") == EC)
        .agg(F.max("land1"))
        .scalar()
    )
    ticket = F.when(F.col("ticket_number") == NULL_TEXT, UNDEFINED_CODE).otherwise(
        F.col("ticket_number")
    )
    cleaned = (
        lookup(
            reports,
            currencies.select("code", F.col("code").alias("currency")),
            {"code": "currency_code"},
        )
        .withColumns(
            {
                "ticket": ticket,
                "pay_date": utc_date("created"),
                "pay_time": format_time_at_offset("created", LOCAL_OFFSET_HOURS),
                "transaction_type": null_if("transaction_type", NULL_TEXT),
                "response_text": null_if("response_text", NULL_TEXT),
                "net": parse_amount("subtotal_iva"),
                "ice": parse_amount("ice_value"),
                **{
                    name: F.when(all_not_null(*PAYMENT_METHOD_KEY), F.col(name))
                    for name in PAYMENT_METHOD_KEY
                },
            }
        )
        .withColumn("total", F.col("net") + parse_amount("iva_value"))
    )
    pay_datetime = F.concat(F.col("pay_date").cast("string"), F.lit(" "), "pay_time")
    keyed = cleaned.withColumn(
        "order_key", F.concat_ws("", "ticket", pay_datetime, "masked_credit_card")
    )
    constants = {"land1": country, "tax_percent": F.lit(TAX_PERCENT)}
    # The payment method determines the bank, so it is safe to deduplicate before the lookup.
    deduplicated = keyed.select(
        *(name for name in COLUMNS if name not in ("bank", *constants))
    ).distinct()
    return (
        lookup(
            deduplicated,
            build_payment_methods(reports),
            PAYMENT_METHOD_KEY,
            spread=["order_key"],
        )
        .withColumns(constants)
        .select(*COLUMNS)
    )


def payment_media(
    spark: SparkSession, raw_dir: str, cipher_key: str = SAMPLE_KEY
) -> DataFrame:
    """Build the payment method dimension."""
    return build_payment_methods(
        with_card_details(
            RawTables(spark, raw_dir).read("card_payments"), Cipher(spark, cipher_key)
        )
    )


def payment_collections_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite this gateway's EC rows in the collections fact table, preserving rows from other feeds."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("card_payments", "lookups")
    fact_df = build_collections_fact(mart.raw, mart.cipher).withColumns(
        {"src": F.lit(EC), "feed": F.lit(GATEWAY_FEED)}
    )
    stored = mart.load(
        "payment_collections",
        fact_df,
        EC,
        system=LEGACY_ERP,
        share={"feed": GATEWAY_FEED},
    )
    return cast_columns(stored.select(*COLUMNS), "double", "net", "total", "ice")
