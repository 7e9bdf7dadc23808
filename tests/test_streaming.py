"""Streaming jobs must produce the same result regardless of micro-batch boundaries or interruptions."""

import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, assert_same_table
from tests.support.extracts import Extract, write_extract
from tests.support.stops import stopped_before_commit
from tests.support.work import measured_work
from tillhouse import Mart
from tillhouse.jobs import JOBS
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.statements import load_statement

# Maps each job to its streaming source tables and the last table it commits in a micro-batch.
STREAMS = {
    "stream_daily_sales": (["billing_lines"], "counted_lines"),
    "stream_payment_totals": (["card_payments"], "best_payment_reports"),
    "stream_stock_on_hand": (["goods_movements"], "stock_on_hand"),
    "stream_payment_order_match": (["web_orders", "card_payments"], "order_payments"),
    "stream_card_sessions": (["card_payments"], "card_attempts"),
}


class IncrementalExtract:
    """A copy of an extract whose streamed tables are delivered incrementally, with rows in random order."""

    def __init__(
        self, extract: Extract, folder: Path, streamed_tables: list[str], parts: int
    ):
        self.folder = folder
        self._parts = parts
        self._delivered = 0
        folder.mkdir()
        self._tables = {
            name: pq.read_table(f"{extract.folder}/{name}.parquet")
            for name in streamed_tables
        }
        for name in SCHEMAS:
            if name in streamed_tables:
                (folder / f"{name}.parquet").mkdir()
            else:
                shutil.copy(f"{extract.folder}/{name}.parquet", folder)

    def deliver(self, parts: int = 1) -> str:
        for part in range(self._delivered, self._delivered + parts):
            for name, table in self._tables.items():
                shuffled_indices = random.Random(name).sample(
                    range(table.num_rows), table.num_rows
                )
                path = self.folder / f"{name}.parquet" / f"{part}.parquet"
                pq.write_table(table.take(shuffled_indices[part :: self._parts]), path)
        self._delivered += parts
        return str(self.folder)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_or_interruption_between_commits(
    spark, soiled, tmp_path, name
):
    streamed_tables, last_table = STREAMS[name]
    source = IncrementalExtract(soiled, tmp_path / "raw", streamed_tables, parts=3)
    mart_dir = str(tmp_path / "mart")
    assert JOBS[name](spark, source.deliver(0), mart_dir).isEmpty()
    JOBS[name](spark, source.deliver(), mart_dir)
    with stopped_before_commit(last_table):
        JOBS[name](spark, source.deliver(), mart_dir)
    JOBS[name](spark, source.deliver(), mart_dir, batch_bytes=1)
    assert_same_table(
        JOBS[name](spark, source.deliver(0), mart_dir),
        soiled.query(load_statement(name)),
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> Extract:
    """Dense orders and payment attempts around midnight on two synthetic tickets and cards, many exactly at a time limit."""
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        offset = timedelta(
            minutes=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return datetime(2022, 1, 31, 12, tzinfo=UTC) + offset

    tickets = ["1", "2", "", None]
    orders = [
        {
            "code": str(n),
            "ticket_number": rng.choice(tickets),
            "created_ts": random_timestamp(),
        }
        for n in range(200)
    ]
    payments = [
        {
            "transaction_id": rng.randrange(12),
            "ticket_number": rng.choice(["1", "2", ""]),
            "masked_credit_card": rng.choice(["000000XXXXXX0001", "000000XXXXXX0002"]),
            "created": random_timestamp(),
            "transaction_type": "SALE",
            "transaction_status": rng.choice(["APPROVAL", "DECLINED"]),
        }
        for _ in range(600)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return Extract(
        spark, write_extract(folder, web_orders=orders, card_payments=payments * 2)
    )


@pytest.mark.parametrize("name", ["stream_payment_order_match", "stream_card_sessions"])
def test_time_limits_are_inclusive_to_the_microsecond(spark, crowded, tmp_path, name):
    raw_dir = IncrementalExtract(
        crowded, tmp_path / "raw", STREAMS[name][0], parts=3
    ).deliver(3)
    expected = crowded.query(load_statement(name))
    assert expected.num_rows > 10
    assert_same_table(JOBS[name](spark, raw_dir, batch_bytes=1), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_sales",
        "stream_stock_on_hand",
        "stream_card_sessions",
        "web_order_upsert",
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, sample, tmp_path, mart_dir, configure, name
):
    streamed_table = STREAMS[name][0][0] if name in STREAMS else "web_orders"
    raw_dir = IncrementalExtract(
        sample, tmp_path / "raw", [streamed_table], parts=1
    ).folder
    rows = pq.read_table(f"{sample.folder}/{streamed_table}.parquet").sort_by(
        "loaded_at"
    )
    batch_size = rows.num_rows // 100
    pq.write_table(
        rows[:-batch_size], raw_dir / f"{streamed_table}.parquet" / "history.parquet"
    )
    JOBS[name](spark, str(raw_dir), mart_dir)
    pq.write_table(
        rows[-batch_size:], raw_dir / f"{streamed_table}.parquet" / "latest.parquet"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    with measured_work(spark) as metrics:
        result = JOBS[name](spark, str(raw_dir), mart_dir)
    assert metrics["written"] <= 10 * batch_size
    assert_same_table(result, sample.query(load_statement(name)))


def test_lines_with_missing_header_or_invalid_date_are_quarantined(
    spark, sample, tmp_path
):
    JOBS["stream_daily_sales"](spark, sample.folder, str(tmp_path))
    expected = sample.rows(f"""
        SELECT vbeln, posnr, if(h.mandt IS NULL, 'NO_HEADER', 'BAD_DATE')
        FROM ({load_statement("live_lines")}) LEFT JOIN ({load_statement("live_headers")}) h USING (src, vbeln)
        WHERE src = 'EC' AND sale_date IS NULL
    """)
    assert {reason for *_, reason in expected} == {"NO_HEADER", "BAD_DATE"}
    assert_rows(
        Mart(spark, sample.folder, str(tmp_path)).read("uncounted_lines").drop("src"),
        expected,
    )
