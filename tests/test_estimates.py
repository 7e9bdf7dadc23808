"""Validate sketch estimates against exact results, and models against held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, collect_row_counts
from tests.support.extracts import write_extract
from tests.support.frames import create_df
from tillhouse import Mart
from tillhouse.models.declines import (
    card_attempts,
    load_decline_model,
    payment_decline_model,
    with_decline_probability,
)
from tillhouse.models.demand import store_demand_forecast
from tillhouse.models.missing_cost import missing_cost_model
from tillhouse.models.recommendations import product_recommendations, recommend
from tillhouse.models.segments import customer_segments, with_segment
from tillhouse.reports.sketches import (
    approx_distinct_customers,
    approx_frequent_products,
    approx_ticket_quantiles,
    estimate_buyers,
)
from tillhouse.settings import SAMPLE_TODAY
from tillhouse.statements import load_statement

INVOICED_LINES_SQL = f"(SELECT * FROM ({load_statement('headed_lines')}) WHERE vbtyp = 'M' AND sale_date IS NOT NULL)"
IDENTIFIED_LINES_SQL = f"""(
    SELECT l.* FROM {INVOICED_LINES_SQL} l JOIN ({load_statement("live_partners")}) p ON p.src = l.src AND p.partner_no = l.kunag
    WHERE kind = 'CUSTOMER' AND ktokd IS DISTINCT FROM 'ZCDT'
)"""
GOODS_SQL = "(SELECT * FROM products WHERE coalesce(grp, grp1) IN ('R', 'C', 'A'))"


@pytest.fixture
def mart(spark, large, tmp_path):
    return Mart(spark, large.folder, str(tmp_path))


def read_quality_metrics(mart: Mart) -> dict[str, tuple[float, float]]:
    return {
        row.metric: (row.value, row.baseline)
        for row in mart.read("model_quality").collect()
    }


def test_distinct_buyers_are_within_three_percent_at_every_rollup_level(
    spark, large, mart
):
    invoices_sql = f"""
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM ({load_statement("live_headers")}))
        WHERE vbtyp = 'M' AND sale_date IS NOT NULL AND vtweg IS NOT NULL AND kunag <> ''
    """
    exact = large.rows(f"""
        SELECT src, 2 - grouping(vtweg) - grouping(month), vtweg, month, count(*), count(DISTINCT kunag)
        {invoices_sql} GROUP BY src, ROLLUP (vtweg, month)
    """)
    estimated = approx_distinct_customers(spark, large.folder, mart.folder).collect()
    assert {row[:5]: row[5] for row in estimated} == pytest.approx(
        {row[:5]: row[5] for row in exact}, rel=0.03, abs=1
    )

    buyers_2022_df = estimate_buyers(
        mart.read("buyer_sketches").filter("year(month_start) = 2022"), ["src"]
    )
    exact = large.rows(
        f"SELECT src, count(DISTINCT kunag) {invoices_sql} AND year(sale_date) = 2022 GROUP BY src"
    )
    assert {row.src: row.buyers for row in buyers_2022_df.collect()} == pytest.approx(
        dict(exact), rel=0.03
    )


def test_ticket_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    tickets = large.rows(f"""
        SELECT src, vtweg, waerk, sale_year, list(value ORDER BY value) FROM (
            SELECT src, vbeln, vtweg, waerk, year(sale_date) AS sale_year, sum(coalesce(netwr, 0)) AS value
            FROM {INVOICED_LINES_SQL} GROUP BY ALL
        ) GROUP BY ALL
    """)
    estimates = {
        row[:4]: row for row in approx_ticket_quantiles(spark, large.folder).collect()
    }
    assert len(estimates) == len(tickets)
    for *group_key, values in tickets:
        row, tolerance = estimates[tuple(group_key)], 0.01 * len(values) + 1
        assert row.tickets == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {"hot": 30_000, "just in": 500, "just out": 399} | {
        f"rare {n}": 1 for n in range(69_101)
    }
    products = np.random.default_rng(1).permutation(
        [name for name, count in counts.items() for _ in range(count)]
    )
    raw_dir = write_extract(
        tmp_path, billing_lines=[{"matnr": name} for name in [*products, "", None]]
    )
    actual = approx_frequent_products(spark, raw_dir).collect()
    assert {row.matnr: row.estimated_lines for row in actual} == pytest.approx(
        {"hot": 30_000, "just in": 500}, abs=100
    )
    assert {row.total_lines for row in actual} == {100_000}


def test_forecast_beats_last_week_baseline(spark, large, mart):
    weekly_sales = large.rows(f"""
        SELECT src, werks, date_trunc('week', sale_date)::DATE, sum(abs(coalesce(fkimg, 0)))
        FROM {INVOICED_LINES_SQL} WHERE werks IS NOT NULL GROUP BY ALL
    """)
    units = {row[:3]: row[3] for row in weekly_sales}
    rows = store_demand_forecast(
        spark, large.folder, mart.folder, today=SAMPLE_TODAY
    ).collect()
    assert len(rows) == 8 * len({key[:2] for key in units if key[2] < date(2023, 3, 6)})
    assert all(
        row.actual == units.get(row[:3], 0) and 0 <= row.forecast < math.inf
        for row in rows
    )
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    baseline = float(
        sum(
            abs(units.get((*row[:2], date(2023, 2, 27)), 0) - row.actual)
            for row in rows
        )
    )
    assert error < 0.9 * baseline
    assert read_quality_metrics(mart)["total_absolute_error"] == pytest.approx(
        (error, baseline)
    )


def test_forecast_has_no_leakage_from_held_out_weeks(spark, tmp_path):
    def run_forecast(units_in_march: int):
        sales = {"20230220": 4, "20230305": 4, "20230306": units_in_march}
        headers = [{"vbeln": day, "fkdat": day, "vbtyp": "M"} for day in sales]
        lines = [
            {"vbeln": day, "posnr": "1", "werks": "T001", "fkimg": Decimal(units)}
            for day, units in sales.items()
        ]
        raw_dir = write_extract(
            tmp_path / str(units_in_march), billing_headers=headers, billing_lines=lines
        )
        return collect_row_counts(store_demand_forecast(spark, raw_dir), "forecast")

    assert run_forecast(1) == run_forecast(900) == {(4.0,): 8}


def test_cost_model_beats_constant_ratio_baseline(spark, sample, tmp_path):
    lines_sql = f"""(
        SELECT vbeln, posnr, abs(kzwi1) AS gross, nullif(abs(vprs), 0) AS cost,
            cost IS NOT NULL AND year(sale_date) < 2023 AS trains
        FROM ({load_statement("headed_lines")}) WHERE src = 'EC' AND kzwi1 <> 0 AND sale_date IS NOT NULL
    )"""
    estimates_df = missing_cost_model(
        spark, sample.folder, str(tmp_path), today=SAMPLE_TODAY
    )
    expected_sql = f"SELECT vbeln, posnr, if(cost IS NULL, 'IMPUTE', 'TEST'), gross, cost FROM {lines_sql} WHERE NOT trains"
    assert_rows(estimates_df.drop("estimate"), sample.rows(expected_sql))
    [(cost_ratio,)] = sample.rows(
        f"SELECT sum(cost) / sum(gross) FROM {lines_sql} WHERE trains"
    )
    rows = estimates_df.collect()
    assert all(0 <= row.estimate < math.inf for row in rows)
    error = sum(
        abs(row.estimate - float(row.known_cost)) for row in rows if row.known_cost
    )
    baseline = sum(
        abs(float(row.gross) * cost_ratio - float(row.known_cost))
        for row in rows
        if row.known_cost
    )
    assert error < 0.5 * baseline
    metrics = read_quality_metrics(Mart(spark, sample.folder, str(tmp_path)))
    assert metrics["total_absolute_error"] == pytest.approx((error, baseline))


def test_decline_model_beats_baseline_and_reproduces_scores_after_reload(
    spark, large, mart
):
    attempts_sql = """(
        SELECT transaction_id, bool_or(transaction_status = 'DECLINED') AS declined,
            min(created) < '2022-10-01' AS trains
        FROM card_payments
        WHERE transaction_type = 'SALE' AND transaction_status IN ('APPROVAL', 'DECLINED') AND created IS NOT NULL
        GROUP BY 1
    )"""
    scored_df = payment_decline_model(
        spark, large.folder, mart.folder, today=SAMPLE_TODAY
    )
    held_out = large.rows(
        f"SELECT transaction_id, declined FROM {attempts_sql} WHERE NOT trains"
    )
    assert_rows(scored_df.drop("probability"), held_out)
    [(base_rate,)] = large.rows(
        f"SELECT avg(declined::INT) FROM {attempts_sql} WHERE trains"
    )
    _, declined, probability = (
        np.array(column) for column in zip(*scored_df.collect(), strict=True)
    )
    auc = (
        np.mean(np.sign(probability[declined][:, None] - probability[~declined])) / 2
        + 0.5
    )
    log_loss, baseline = (
        -np.mean(np.log(np.where(declined, p, 1 - p))) for p in (probability, base_rate)
    )
    assert auc > 0.7
    assert log_loss < baseline
    assert read_quality_metrics(mart)["area_under_roc"][0] == pytest.approx(
        auc, abs=0.001
    )
    assert read_quality_metrics(mart)["log_loss"] == pytest.approx((log_loss, baseline))

    rescored_df = with_decline_probability(
        card_attempts(mart.raw.read("card_payments")), load_decline_model(mart)
    )
    assert collect_row_counts(scored_df) <= collect_row_counts(
        rescored_df, *scored_df.columns
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, request, tmp_path, size
):
    extract = request.getfixturevalue(size)
    segmented_df = customer_segments(
        spark, extract.folder, str(tmp_path), today=SAMPLE_TODAY
    )
    features_sql = f"""
        SELECT src, kunag, DATE '2023-04-30' - max(sale_date), count(DISTINCT vbeln), sum(abs(coalesce(fkimg, 0)))
        FROM {IDENTIFIED_LINES_SQL} WHERE sale_date <= '2023-04-30' GROUP BY ALL
    """
    assert_rows(segmented_df.drop("segment"), extract.rows(features_sql))
    matrix = np.array([row[2:] for row in segmented_df.collect()], dtype=float)
    features, segments = np.log1p(matrix[:, :3]), matrix[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        > 0.97
    )
    assert ((features - centroids[segments]) ** 2).sum() < 0.35 * (features**2).sum()

    model_df = Mart(spark, extract.folder, str(tmp_path)).read("segment_model")
    assert collect_row_counts(
        with_segment(segmented_df.drop("segment"), model_df)
    ) == collect_row_counts(segmented_df)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large
):
    cutoff = date(2022, 6, 30)
    first_purchases = large.rows(
        f"SELECT src, kunag, matnr, min(sale_date) FROM {IDENTIFIED_LINES_SQL} JOIN {GOODS_SQL} USING (src, matnr) GROUP BY ALL"
    )
    history = {row[:3] for row in first_purchases if row[3] <= cutoff}
    held_out = {row[:3] for row in first_purchases} - history
    recommended = collect_row_counts(
        product_recommendations(spark, large.folder, until=cutoff),
        "src",
        "kunag",
        "matnr",
    )
    customers = {purchase[:2] for purchase in history}
    assert not history & recommended.keys()
    assert sum(key[:2] in customers for key in recommended) == 10 * len(customers)

    ranking = large.rows(f"""
        SELECT src, matnr FROM {INVOICED_LINES_SQL} JOIN {GOODS_SQL} USING (src, matnr) WHERE sale_date <= '{cutoff}'
        GROUP BY ALL ORDER BY count(*) DESC LIMIT 400
    """)

    def get_unpurchased_products(src: str, buyer: str) -> list[tuple]:
        return [
            (src, buyer, item)
            for item_src, item in ranking
            if item_src == src and (src, buyer, item) not in history
        ]

    best_sellers = {
        key
        for customer in customers
        for key in get_unpurchased_products(*customer)[:10]
    }
    assert len(held_out & recommended.keys()) > len(held_out & best_sellers)


def test_top_recommendation_scores_match_brute_force(spark):
    rng = random.Random(4)
    purchases = {
        buyer: {*rng.sample(range(buyer % 3, 60, 3), 4), rng.randrange(60)}
        for buyer in range(40)
    }
    purchases |= {40: set(range(58)), 41: {7}}
    rows = [
        ("EC", buyer, item, str(item % 3), 1)
        for buyer, items in purchases.items()
        for item in items
    ]
    sales_df = create_df(
        spark, "src string, kunag int, matnr int, shelf string, invoices int", rows
    )
    actual = {
        (row.kunag, row.place): row.score
        for row in recommend(sales_df, sales_df, 5).collect()
    }
    expected = {
        (buyer, rank): score
        for buyer, scores in brute_force.score_unpurchased_products(
            purchases, activity=lambda item: item % 3
        ).items()
        for rank, score in enumerate(sorted(scores, reverse=True)[:5], start=1)
    }
    assert actual == pytest.approx(expected, rel=1e-3)
