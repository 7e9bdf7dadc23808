"""Document lineage audits over chains of arbitrary length that may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.graphs import find_roots, summarize_reachability
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import union_by_name
from tillhouse.sources.documents import DOCUMENT_KEY, billing_headers
from tillhouse.sources.raw import RawTables


def document_flow_reach(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the descendant count, depth and leaf count for each root document in the document flow."""
    flow = RawTables(spark, raw_dir).live("doc_flow")
    reachability = summarize_reachability(
        flow.withColumnsRenamed({"vbelv": "parent", "vbeln": "node"}), ["src"]
    )
    return reachability.select(
        "src",
        "root",
        F.col("reached").alias("documents"),
        F.col("depth").cast("int"),
        "ends",
    )


def reversal_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trace every billing document back through credits and reversals to its root document.

    A chain is BROKEN if its root references a missing document, and a CYCLE if it has no root.
    """
    headers = billing_headers(RawTables(spark, raw_dir))
    root_lookup = headers.select(
        "src",
        F.col("vbeln").alias("root"),
        F.col("sale_date").alias("root_date"),
        F.when(is_non_empty("sfakn"), "BROKEN").otherwise("COMPLETE").alias("outcome"),
    )
    parent_refs = headers.select(
        "src", F.col("vbeln").alias("node"), F.col("sfakn").alias("parent")
    )
    edges = lookup(
        parent_refs,
        headers.select(*DOCUMENT_KEY),
        {"vbeln": "parent", "src": "src"},
        how="inner",
    )
    lineage = find_roots(edges, ["src"]).withColumnRenamed("node", "vbeln")

    descendants = lookup(
        lineage, root_lookup, ["root", "src"], spread=DOCUMENT_KEY
    ).fillna({"outcome": "CYCLE"})
    roots = root_lookup.withColumns({"vbeln": F.col("root"), "depth": F.lit(0)}).join(
        lineage, DOCUMENT_KEY, "left_anti"
    )
    return union_by_name(roots, descendants).select(
        "src", "vbeln", "root", F.col("depth").cast("int"), "root_date", "outcome"
    )
