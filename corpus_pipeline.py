"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result is
materialized to shared storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.near_duplicates import mark_near_duplicates
from tillhouse.llm.quality import fit_references, score_quality
from tillhouse.llm.queries import WORD_BPE
from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.tokenizer import resolve_tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or match no reference language."""
    return score_quality(docs, fit_references(docs)).filter("kept").select(*COLUMNS)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence and drop documents with only duplicate lines. Null text becomes empty."""
    deduped_df = remove_duplicate_lines(docs)
    all_lines_removed = (F.col("n_lines") > 0) & (
        F.col("n_removed_lines") == F.col("n_lines")
    )
    return (
        deduped_df.filter(~all_lines_removed)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per near-duplicate cluster (80% overlap of five-word shingles)."""
    retained_df = mark_near_duplicates(docs).filter("kept").select(*COLUMNS)
    ids_are_unique = docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()
    if ids_are_unique:
        return retained_df
    return (
        retained_df.groupBy("doc_id", "text")
        .agg(F.min(F.struct(*COLUMNS[2:])).alias("rest"))
        .select("doc_id", "text", "rest.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in sf_dir. Null and empty texts never match."""
    marked_df = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return marked_df.filter(~F.col("contaminated")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the doc_id, token IDs and token count for each row. Null and empty texts produce no tokens."""
    return encode_documents(docs, resolve_tokenizer_path(WORD_BPE)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir. Each stage's files are deleted once the next stage is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_steps = ShuffleCleanupSteps(spark)
    for _, stage in STAGES:
        with previous_steps:
            previous_steps = ShuffleCleanupSteps(spark)
            docs = previous_steps.write(stage(spark, docs, sf_dir))
    return docs
