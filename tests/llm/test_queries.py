"""Test queries on the sample corpus against equivalent SQL where possible, otherwise by held-out accuracy."""

import duckdb
import pytest

from tests.support.compare import assert_same_table
from tillhouse.llm import queries
from tillhouse.statements import load_statement


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


def query(folder, sql, **extra_tables):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "benchmark"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


def query_first_row(folder, sql, **extra_tables):
    return tuple(query(folder, sql, **extra_tables).to_pylist()[0].values())


@pytest.mark.parametrize("name", ["repeated_span_removal", "near_duplicate_components"])
def test_query_matches_reference_sql(spark, corpus, name):
    assert_same_table(
        getattr(queries, name)(spark, corpus), query(corpus, load_statement(name))
    )


def test_quality_metrics_match_sql_and_predictions_match_labels(spark, corpus):
    scored_df = queries.document_quality(spark, corpus)
    expected = query(corpus, load_statement("base_quality_measures"))
    assert_same_table(scored_df.select(expected.column_names), expected)
    sql = """SELECT avg(kept::int) FILTER (quality = 1 AND NOT base_failed), avg(kept::int) FILTER (quality = 0)
        FROM judged JOIN labels USING (doc_id)"""
    true_positive_rate, false_positive_rate = query_first_row(
        corpus, sql, judged=scored_df.toArrow()
    )
    assert true_positive_rate > 0.995 and false_positive_rate < 0.05


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    sql = """SELECT avg(predicted) FILTER (toxic = 1), avg(toxic) FILTER (predicted = 1)
        FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    recall, precision = query_first_row(
        corpus, sql, scores=queries.toxicity_scores(spark, corpus).toArrow()
    )
    assert recall > 0.9 and precision > 0.9


def test_flags_only_documents_containing_benchmark_items(spark, corpus):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    contaminated_df = (
        queries.benchmark_contamination(spark, corpus)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_same_table(contaminated_df, query(corpus, expected_sql))


def test_attention_model_scores_held_out_and_training_texts_similarly(spark, corpus):
    sql = """SELECT count(*), median(score / n_tokens) FILTER (held_out),
        median(score / n_tokens) FILTER (NOT held_out),
        max(train_tokens) = sum(n_tokens) FILTER (NOT held_out) FROM scores"""
    row_count, held_out_median, train_median, token_counts_match = query_first_row(
        corpus, sql, scores=queries.language_model_scores(spark, corpus).toArrow()
    )
    assert (row_count,) == query_first_row(
        corpus, "SELECT count(*) FROM documents"
    ) and token_counts_match
    assert held_out_median == pytest.approx(train_median, rel=0.05)
