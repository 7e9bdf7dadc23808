import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support.frames import create_df
from tillhouse.llm.character_model import WORD_START, fit_character_model
from tillhouse.llm.deobfuscation import Deobfuscator, build_lattice
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

# Mild insults, inserted into synthetic texts and deliberately obfuscated in the tests below.
INSULTS = ["idiot", "worthless", "stupid", "fool"]
LABELS_SCHEMA = "doc_id long, toxic long"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 40)} {INSULTS[n // 4 % 4] if n % 4 == 0 else ''} {generate_text(-n - 999, 40)}"
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9006, 0),
    ]
    return train_toxicity_model(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("the 1d10t is", "the idiot is"),
        ("W0RTHL3$$", "worthless"),
        ("stuuuupid fooooool", "stupid fool"),
        ("an iidiot, ssttuuppiidd ffooll", "an idiot, stupid fool"),
        ("kkaarréé kalorééne", "karé kaloréne"),
        ("worthless fool", "worthless fool"),
        ("that s t u p i d, kalo", "that stupid, kalo"),
        ("i.d.i.o.t and $tu-p!d", "idiot and stupid"),
        ("1 d 1 0 t", "idiot"),
        ("Kalo, mine!\n\nOf  2024.", "kalo, mine!\n\nof  2024."),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, disguised, restored):
    texts = pa.array(["x y", disguised, "z"])
    assert Deobfuscator(model.spelling).restore_all(texts).to_pylist() == [
        "x y",
        restored,
        "z",
    ]


@pytest.mark.parametrize("observed", ["1d10t", "f00l", "k a l 0", "saaate-v0pidafegu"])
def test_viterbi_finds_minimum_cost_path(model, observed):
    paths = {"": 0.0}
    for candidates in build_lattice(observed):
        extended = sorted(
            (cost + edge_cost, text + suffix)
            for text, cost in paths.items()
            for suffix, edge_cost in candidates
        )
        paths = {text: cost for cost, text in reversed(extended)}

    def total_cost(text):
        context, cost = WORD_START, paths[text]
        for character in text + " ":
            context, step_cost = model.spelling.step(context, character)
            cost += step_cost
        return cost

    assert total_cost(Deobfuscator(model.spelling).restore(observed)) == pytest.approx(
        min(map(total_cost, paths))
    )


def test_pruning_preserves_probabilities_of_retained_ngrams(spark):
    docs = documents(
        spark,
        [
            (
                1,
                "kalomi " * 20
                + " ".join(f"kalo{letter}" for letter in "bcdfghjnpqrstvwxyz"),
            )
        ],
    )
    unpruned = fit_character_model(docs)
    pruned = fit_character_model(docs, max_ngrams=40)
    assert pruned.probability("kalo", "m") == pytest.approx(
        unpruned.probability("kalo", "m")
    )
    assert 0 < pruned.probability("kalo", "b") < unpruned.probability("kalo", "b")


def test_detects_toxicity_in_unseen_texts_after_deobfuscation(spark, model):
    toxic_texts = [
        f"{generate_text(500, 60)} {word}"
        for word in ("idiot", "1d10t", "s t u p i d", "fooool")
    ]
    toxic_texts.append(f"{generate_text(501, 150_000)} w0rthless")
    rows = [*enumerate(toxic_texts), (100, generate_text(502, 5000)), *EDGE_CASE_ROWS]
    scores = (
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.score >= 0.3) == list(
        range(len(toxic_texts))
    )


def test_learns_toxic_word_that_only_occurs_with_other_insults(spark):
    insults = {0: "idiot", 1: "worthless", 2: "idiot fool", 3: "worthless fool"}
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 30)} {insults.get(n % 16, '')}") for n in range(160)],
    )
    extra_docs = documents(
        spark,
        [(1000 + n, f"{generate_text(n, 9)} {insults[n % 2]}") for n in range(40)],
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 16 < 4)) for n in range(160)] + [(1000 + n, 1) for n in range(40)],
    )
    assert (
        train_toxicity_model(docs.union(extra_docs), labels).scorer.score(
            pa.array(["a fool"])
        )
        > 0.9
    )


def test_handles_empty_input_and_column_name_collisions(spark, model):
    untrained_model = train_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    docs = documents(spark, [(1, "1d10t")]).withColumns(
        {"score": F.lit("high"), "_result": F.lit(7)}
    )
    row = score_toxicity(docs, untrained_model).first()
    assert row.score < 0.1 and row["_result"] == 7
    assert score_toxicity(documents(spark, []), model).collect() == []
