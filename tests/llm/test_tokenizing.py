"""Test BPE encoding, decoding and token counts against the tokenizers library's output for whole texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support.frames import create_df
from tillhouse.llm.bpe import (
    EncodedText,
    merge_encodings,
    decode_documents,
    encode_documents,
    split_leaf_ranges,
)
from tillhouse.llm.queries import BYTE_BPE, WORD_BPE
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t'sa.1é中😀\u00a0\u2003\u0085\u0301\u0323İΣ\x1c",
    "'re",
    "the",
    "  ",
    "<|endoftext|>",
    "<|",
    "aaaaaaa",
]


def generate_fuzz_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


EDGE_CASE_TEXTS = [
    generate_text(1, 6000),
    "a" * 5001,
    "ab" * 2500 + " end",
    generate_text(2, 700).replace(" ", ""),
    f"{generate_text(3, 200)}{' ' * 3000}\n\n{generate_text(4, 200)}",
    "<|endoftext|>" * 300,
    "1234567" * 500,
    "a" + "\u0301" * 1500 + "\u0323" * 1500,
    *(generate_fuzz_text(seed, 2000) for seed in range(12)),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (0, EDGE_CASE_TEXTS[0]),
    (0, EDGE_CASE_TEXTS[1]),
    (None, EDGE_CASE_TEXTS[1]),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(library.to_str())


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("leaf_chars", [37, 400])
def test_merged_encodings_match_reference_regardless_of_chunk_boundaries(
    library, encoder, leaf_chars
):
    for text in EDGE_CASE_TEXTS[1:]:
        chunks = [
            text[start:stop]
            for start, stop in split_leaf_ranges(0, len(text), leaf_chars)
        ]
        merged = merge_encodings(
            encoder, [EncodedText(chunk, encoder.encode_one(chunk)) for chunk in chunks]
        )
        assert merged.ids.tolist() == reference_token_ids(library, text)


def test_document_encoding_and_decoding_match_reference_tokenizer(spark, path, library):
    encoded_df = encode_documents(
        documents(spark, ROWS).withColumn("ids", F.lit(1)),
        path,
        leaf_chars=600,
        decode=True,
    )
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in ROWS]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert normalize_rows(encoded_df.collect()) == normalize_rows(expected)


def test_byte_level_ids_decode_to_original_text(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    invalid_ids_df = create_df(
        spark, "doc_id long, ids array<int>", [(-1, None), (-2, [None, 64, 99_999, -5])]
    )
    decoded_df = decode_documents(
        encode_documents(documents(spark, ROWS), path).union(invalid_ids_df), path
    )
    expected = [(-1, ""), (-2, "a"), *((doc_id, text or "") for doc_id, text in ROWS)]
    assert normalize_rows(
        decoded_df.select("doc_id", "decoded").collect()
    ) == normalize_rows(expected)


def test_token_counts_are_exact_when_chunk_overlap_must_grow(spark, path, library):
    counts_df = count_tokens(
        documents(spark, ROWS).withColumn("n_tokens", F.lit("x")),
        path,
        chunk_chars=300,
        overlap=96,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(library, text)))
        for doc_id, text in ROWS
    ]
    assert normalize_rows(counts_df.collect()) == normalize_rows(expected)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(BYTE_BPE)
    assert (
        encode_documents(empty_df, path).collect()
        == count_tokens(empty_df, path).collect()
        == []
    )
