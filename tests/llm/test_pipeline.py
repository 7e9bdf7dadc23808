import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support.frames import create_df
from tillhouse.llm.queries import WORD_BPE
from tillhouse.llm.tokenizer import resolve_tokenizer_path

ITEM = generate_text(-1000, 30)
FOOTER = generate_text(-1001, 12)


def with_all_columns(spark, rows):
    extra_columns = {
        "lang": F.when(F.col("doc_id") < 9000, "xx"),
        "source": F.lit(None).cast("string"),
    }
    return documents(spark, rows).withColumns(
        extra_columns | {"n_chars": F.length("text").cast("long")}
    )


def write_corpus(spark, corpus_dir, rows):
    with_all_columns(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(20)} | {
        20: f"{generate_text(20, 200)}\n{FOOTER}",
        21: generate_text(21, 200),
    }
    rows = [
        *(clean | {21: f"{clean[21]}\n{FOOTER}!"}).items(),
        (0, clean[0]),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (30, generate_text(30, 200).upper()),
        (31, clean[1]),
        (32, replace_random_words(clean[2], 1, 2)),
        (33, f"{generate_text(33, 99)} {ITEM}"),
    ]
    encoded = (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
        .orderBy("doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    assert [(row.doc_id, row.ids) for row in encoded] == [
        (n, tokenizer.encode(text).ids) for n, text in clean.items()
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 0),
        ("line_dedup", 10),
        ("near_dedup", 9),
        ("decontamination", 10),
        ("bpe_encoding", 10),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    docs = with_all_columns(spark, EDGE_CASE_ROWS)
    colliding_cols = dict.fromkeys(
        ["kept", "n_lines", "contaminated", "ids", "rank"], F.lit("x")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs.withColumns(colliding_cols), write_corpus(spark, tmp_path, [])
    )
    assert len(result_df.collect()) == kept
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
