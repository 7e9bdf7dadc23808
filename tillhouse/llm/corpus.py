"""Corpus table schemas and helpers for joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import tune_shuffle_partitions

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

# Composite key that identifies a document and defines its sort order; see `with_document_key`.
DOCUMENT_KEY = ["rank", "text_hash"]


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return tune_shuffle_partitions(
        spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")
    )


def raw_text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def whole_text() -> Column:
    """Return `raw_text` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(raw_text())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _document_key_columns() -> list[Column]:
    text_hash = F.xxhash64(F.col("text").cast("string"))
    fallback_rank = F.shiftrightunsigned(text_hash, 2).bitwiseOR(1 << 62)
    return [F.coalesce(F.col("doc_id").cast("long"), fallback_rank), text_hash]


def with_document_key(
    docs: DataFrame, *extra_cols: str, text: Callable[[], Column] = whole_text
) -> DataFrame:
    """Select the document key (`rank`, `text_hash`), `text` and any extra columns.

    The key orders documents independently of partitioning: by id with null ids last, then by text hash.
    Rows with the same id and text are duplicates of one document and share a key.
    """
    return docs.select(*_document_key_columns(), text(), *extra_cols).toDF(
        *DOCUMENT_KEY, "text", *extra_cols
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    name = "_result"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join results to documents on `DOCUMENT_KEY`. `results_df` must have at most one row per key.

    Return the joined DataFrame and the name of the struct column holding the results, which is null
    for unmatched documents.
    """
    key_col = unused_column_name(docs)
    keyed_df = docs.withColumn(
        key_col,
        F.struct(
            *(
                expr.alias(field)
                for expr, field in zip(_document_key_columns(), DOCUMENT_KEY)
            )
        ),
    )
    result_col = unused_column_name(keyed_df)
    # Use a shuffle hash join built on the narrow results to avoid sorting the document text.
    struct_df = results_df.select(F.struct("*").alias(result_col)).hint("shuffle_hash")
    return (
        keyed_df.join(
            struct_df,
            [
                F.col(key_col)[field] == F.col(result_col)[field]
                for field in DOCUMENT_KEY
            ],
            "left",
        ).drop(key_col),
        result_col,
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
