"""The EC catalog of sales document lines: orders and invoices in a common schema, with labels for their codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.functions.dates import (
    UNSET_DATE,
    UNSET_DATE_TEXT,
    format_erp_time,
    erp_date,
    erp_date_or_unset,
    erp_date_in_window,
    erp_text_in_window,
)
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.narrowing import prefilter_by_keys, should_prefilter
from tillhouse.operators.picks import first_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.orders.milestones import with_milestones
from tillhouse.settings import EC, DateWindow, RunSettings
from tillhouse.sources.documents import (
    DOCUMENT_KEY,
    join_billing_lines,
    billing_headers,
    order_lines,
)
from tillhouse.sources.raw import RawTables

# Values of the doc_kind column.
ORDER = "PEDIDO"
INVOICE = "VENTA"

INPUTS = (
    "order_lines",
    "billing_headers",
    "billing_lines",
    "doc_flow",
    "partners",
    "lookups",
)
COLUMNS = (
    "doc_kind vbeln posnr doc_date created_on created_time doc_class reference matnr type_text status "
    "status_text packed_on shipped_on delivered_on carrier class_text terms_text ref_order ref_posnr"
).split()

# Additional columns that are stored but not returned by the load job.
DETAIL_COLUMNS = "vbtyp vtweg zterm assignment payment_ticket rejection_reason packed_time shipped_time delivered_time".split()


def _with_label(
    rows: DataFrame, raw: RawTables, domain: str, code: str, name: str
) -> DataFrame:
    labels = raw.lookup("label", EC).filter(F.col("domname") == domain)
    return lookup(
        rows, labels.select("code", F.col("ddtext").alias(name)), {"code": code}
    )


def _with_type_text(df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the label of the one-character document category. Label codes may be padded, so join on the first character."""
    labels = raw.lookup_rows("label", EC).filter(F.col("domname") == "VBTYP")
    latest_labels = first_per_key(
        labels.withColumn("initial", F.substring("code", 1, 1)),
        ["initial"],
        [F.desc("row_id")],
    )
    type_labels = latest_labels.select("initial", F.upper("ddtext").alias("type_text"))
    return lookup(df, type_labels, {"initial": F.substring("vbtyp", 1, 1)})


def _order_rows(raw: RawTables, cipher: Cipher, window: DateWindow) -> DataFrame:
    in_window = erp_date_in_window("bstdk", window)
    if window.start <= UNSET_DATE <= window.end:
        in_window |= F.col("bstdk") == UNSET_DATE_TEXT
    orders = raw.live("order_lines", EC)
    use_prefilter = should_prefilter(orders, erp_text_in_window("bstdk", window))
    order_numbers = orders.filter(in_window).select("vbeln") if use_prefilter else None
    lines = with_milestones(
        order_lines(raw, EC, where=in_window), raw, cipher, order_numbers
    )
    return (
        _with_label(lines, raw, "STATUS", "zzestado", "status_text")
        .withColumns({"doc_kind": F.lit(ORDER), "doc_date": erp_date_or_unset("bstdk")})
        .withColumnsRenamed(
            {"auart": "doc_class", "bstnk": "reference", "zzestado": "status"}
        )
        .withColumnsRenamed({"zzidpago": "payment_ticket", "abgru": "rejection_reason"})
    )


def _invoice_rows(raw: RawTables, window: DateWindow) -> DataFrame:
    """Return the invoice lines in the date window, plus headers that have no lines.

    Those headers come from a separate anti join, since an outer join couldn't split the skewed
    partition of a very large document.
    """
    headers = billing_headers(raw, EC, window=window)
    lines = raw.live("billing_lines", EC)
    if should_prefilter(
        raw.live("billing_headers", EC), erp_text_in_window("fkdat", window)
    ):
        lines = prefilter_by_keys(lines, headers, "vbeln")
    return (
        union_by_name(
            join_billing_lines(lines, headers), anti_join(headers, lines, DOCUMENT_KEY)
        )
        .transform(_with_label, raw, "FKART", "fkart", "class_text")
        .transform(_with_label, raw, "ZTERM", "zterm", "terms_text")
        .withColumn("doc_kind", F.lit(INVOICE))
        .withColumnsRenamed(
            {"sale_date": "doc_date", "fkart": "doc_class", "xblnr": "reference"}
        )
        .withColumnsRenamed(
            {"vgbel": "ref_order", "vgpos": "ref_posnr", "zuonr": "assignment"}
        )
    )


def document_catalog(raw: RawTables, cipher: Cipher, window: DateWindow) -> DataFrame:
    """Return the order and invoice lines in the date window, with the carrier name encrypted."""
    documents = _with_type_text(
        union_by_name(_order_rows(raw, cipher, window), _invoice_rows(raw, window)), raw
    )
    derived_columns = {
        "created_on": erp_date("erdat"),
        "created_time": format_erp_time("erzet"),
        "carrier": cipher.encrypt("carrier"),
    }
    return documents.withColumns(derived_columns).select(
        "src", *COLUMNS, *DETAIL_COLUMNS
    )


def document_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the run's date window in the EC document catalog and return its rows with carriers decrypted."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check(*INPUTS)
    window = mart.settings.window
    stored = mart.load(
        "document_catalog",
        document_catalog(mart.raw, mart.cipher, window),
        EC,
        window=window,
    )
    return mart.cipher.decrypt_all(stored.select(*COLUMNS))
