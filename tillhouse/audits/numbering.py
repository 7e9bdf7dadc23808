"""Audit of fiscal invoice numbers, which the tax authority expects to be consecutive and unique."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordered import find_sequence_gaps
from tillhouse.operators.shapes import union_by_name
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize

FISCAL_NUMBER_PATTERN = r"^[A-Z0-9]+-[0-9]{1,18}\z"


def fiscal_number_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the sequence gaps and duplicate numbers in each fiscal series."""
    headers = (
        RawTables(spark, raw_dir)
        .live("billing_headers")
        .filter(F.col("xblnr").rlike(FISCAL_NUMBER_PATTERN))
    )
    series = F.substring_index("xblnr", "-", 1).alias("series")
    number = F.substring_index("xblnr", "-", -1).try_cast("long").alias("number")
    doc_counts = materialize(
        headers.groupBy("src", series, number).agg(F.count("*").alias("documents"))
    )
    gaps = find_sequence_gaps(doc_counts, ["src", "series"], "number").withColumns(
        {"finding": F.lit("GAP"), "documents": F.lit(0)}
    )
    duplicates = doc_counts.filter(F.col("documents") > 1).withColumns(
        {
            "first_no": F.col("number"),
            "last_no": F.col("number"),
            "finding": F.lit("REUSED"),
        }
    )
    return union_by_name(gaps, duplicates).drop("number")
