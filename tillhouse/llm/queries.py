"""Queries that run each operator with production parameters on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.corpus import DOCUMENT_KEY, with_document_key, in_fold, read_table
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.language_model import score_texts, subword_ids, train_language_model
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.near_duplicates import mark_near_duplicates
from tillhouse.llm.quality import fit_references, score_quality
from tillhouse.llm.substrings import remove_repeated_spans
from tillhouse.llm.tallies import count_words
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer import broadcast_vocabulary, resolve_tokenizer_path
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.unigrams import unigram_scores
from tillhouse.llm.words import lower_words
from tillhouse.storage.scratch import materialize

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels, holding out one of four folds."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def encoding_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(WORD_BPE, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select("doc_id", "contaminated", "quoted")


def repeated_span_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words that span deduplication removes from each document, and a digest of the rest."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_spans(
        read_table(spark, corpus_dir, "documents"), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline.

    One of seven folds is held out from training.
    """
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", in_fold(7, 2)
    )
    vocabulary = broadcast_vocabulary(
        spark, resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    word_counts = materialize(count_words(docs.filter(~F.col("held_out")), lower_words))
    baseline = unigram_scores(docs, word_counts)
    encoded = materialize(
        with_document_key(docs, "doc_id", "held_out")
        .withColumn("ids", subword_ids(vocabulary))
        .drop("text")
    )
    model = train_language_model(
        encoded.filter(~F.col("held_out")), word_counts, vocabulary
    )
    scored = score_texts(encoded, model).drop("ids").join(baseline, DOCUMENT_KEY)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def duplicate_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines from each document that are within two edits of an earlier line in the corpus."""
    deduplicated = remove_duplicate_lines(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigram shingles, and flag the one to keep in each cluster."""
    marked = mark_near_duplicates(
        read_table(spark, corpus_dir, "documents"), MinHashConfig(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
