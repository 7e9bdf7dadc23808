import pytest
from pyspark.sql import functions as F

from tests.support.frames import create_df
from tillhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def model(spark):
    topics = {
        "casino": True,
        "poker": True,
        "garden": False,
        "museum": False,
        "recipes": False,
    }
    rows = [
        (f"https://{topic}{n}.example.com/p{n}", blocked)
        for topic, blocked in topics.items()
        for n in range(12)
    ]
    rows += [(f"https://site{n}.example.com/jackpot/{n}", True) for n in range(8)]
    return train_url_model(
        create_df(
            spark,
            LABELLED_URL_SCHEMA,
            [*rows, (None, False), ("https://x.example", None)],
        ),
        buckets=4096,
    )


def collect_verdicts(spark, model, urls):
    classified_df = classify_urls(
        create_df(spark, "url string", [(url,) for url in urls]), RULES, model
    )
    return [
        tuple(row)
        for row in classified_df.select("host", "path", "rule", "verdict").collect()
    ]


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/de/#top": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "http://garden.net?u=http://a.net/": ("garden.net", "", None, ALLOW),
        "http://Ägarden.net:80/a\nb": ("Ägarden.net:80", "/a\nb", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert collect_verdicts(spark, model, cases) == list(cases.values())


def test_model_classifies_unseen_hosts_and_paths(spark, model):
    long_url = "https://a.example/" + "x" * 100_000 + "/jackpot/"
    urls = [
        "http://my-casino.example",
        "http://other.example/jackpot/",
        long_url,
        long_url,
        "http://my-museum.example/a",
    ]
    assert [row[3] for row in collect_verdicts(spark, model, urls)] == [
        BLOCK,
        BLOCK,
        BLOCK,
        BLOCK,
        ALLOW,
    ]


def test_handles_empty_input_and_column_name_collisions_without_python_udfs(
    spark, model
):
    pages_df = create_df(
        spark, "url string", [("http://casino.example/",)]
    ).withColumns({"host": F.lit(1), "rule": F.lit(2)})
    result_df = classify_urls(
        pages_df, [], train_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    )
    assert result_df.select("host", "rule", "verdict").first() == (
        "casino.example",
        None,
        ALLOW,
    )
    assert "Python" not in result_df._jdf.queryExecution().toString()
    assert collect_verdicts(spark, model, []) == []
