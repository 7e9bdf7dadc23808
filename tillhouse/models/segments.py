"""RFM customer segmentation by purchase recency, frequency and volume."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import QUANTITY_TYPE, total
from tillhouse.mart import Mart
from tillhouse.sales.parties import filter_identified_buyers
from tillhouse.settings import DateWindow, resolve_run_date
from tillhouse.sources.documents import (
    aggregate_billing_lines,
    billed_units,
    read_invoice_headers,
)
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize, materialize_and_count

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "invoices", "units")

# Each segment's standardized centroid, and the means and standard deviations of ln(1 + feature) used for scaling.
MODEL_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        **{name: pa.list_(pa.float64()) for name in ("centre", "means", "deviations")},
    }
)


def compute_rfm_features(raw: RawTables, today: date) -> DataFrame:
    """Compute days since the last invoice, invoice count and total units for each identified buyer."""
    invoices = filter_identified_buyers(
        read_invoice_headers(raw, window=DateWindow(date.min, today)), raw
    )
    return (
        aggregate_billing_lines(
            raw.live("billing_lines"),
            invoices,
            ["kunag", "sale_date"],
            units=F.sum(billed_units()),
        )
        .groupBy("src", "kunag")
        .agg(
            F.datediff(date_literal(today), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("invoices"),
            total("units", QUANTITY_TYPE).alias("units"),
        )
    )


def _standardize_features(means: Sequence[float], stddevs: Sequence[float]) -> Column:
    feature_stats = zip(RFM_FEATURES, means, stddevs, strict=True)
    return F.array(
        *(
            (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        )
    )


def fit_segments(customers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit k-means on the distinct feature vectors, weighted by customer count. Returns one model row per segment."""
    means, stddevs = customers.agg(
        *(
            F.array(*(statistic(F.log1p(feature)) for feature in RFM_FEATURES))
            for statistic in (F.avg, F.stddev_pop)
        )
    ).first()
    points, point_count = materialize_and_count(
        customers.groupBy(*RFM_FEATURES).count()
    )
    centroids = []
    if point_count:
        features = points.select(
            array_to_vector(_standardize_features(means, stddevs)).alias("features"),
            "count",
        )
        centroids = (
            KMeans(k=num_segments, weightCol="count", seed=1, tol=0.005, maxIter=100)
            .fit(features)
            .clusterCenters()
        )
    centroids_by_units = sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )
    rows = [
        {"segment": segment, "centre": centroid, "means": means, "deviations": stddevs}
        for segment, centroid in enumerate(centroids_by_units)
    ]
    return customers.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, MODEL_SCHEMA)
    )


def with_segment(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the segment with the nearest centroid. Segments are numbered by ascending units."""
    segments = model.collect()
    if not segments:
        return customers.withColumn("segment", F.lit(None).cast("int"))

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (F.col("_point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = (
        F.struct(squared_distance(row.centre), F.lit(row.segment).alias("segment"))
        for row in segments
    )
    standardized = customers.withColumn(
        "_point", _standardize_features(segments[0].means, segments[0].deviations)
    )
    return standardized.withColumn(
        "segment", F.array_min(F.array(*distances))["segment"]
    ).drop("_point")


def customer_segments(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Cluster the identified buyers of both sources into five segments, and save the model to segment_model."""
    mart = Mart(spark, raw_dir, mart_dir)
    customers = materialize(
        compute_rfm_features(mart.raw, resolve_run_date(today, mart.is_trial))
    )
    model = fit_segments(customers)
    mart.table("segment_model").overwrite(model)
    return with_segment(customers, model)
