"""Tests for card payment jobs using handwritten reports. All cards, banks and tickets are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows
from tests.support.extracts import encrypt_texts, write_extract
from tests.support.stops import stopped_before_commit
from tillhouse import RawTables, TableArea
from tillhouse.payments.collections_fact import payment_collections_load
from tillhouse.payments.ingest import FILE_COLUMNS, ingest_payment_files
from tillhouse.payments.reconciliation import duplicate_charges
from tillhouse.sources.delimited import write_delimited

REPORT = {
    "transaction_id": 1,
    "ticket_number": "T",
    "created": datetime(2021, 3, 10, 3, tzinfo=UTC),
    "transaction_type": "SALE",
    "transaction_status": "APPROVAL",
    "currency_code": "USD",
    "subtotal_iva": " 9.5",
    "iva_value": "0.50",
}


def test_collections_use_utc_date_and_max_bank_per_card(spark, tmp_path):
    credit, bank_a, bank_b = encrypt_texts(spark, "credit", "Bank A", "Bank B")
    card = {
        "masked_credit_card": "0000XX",
        "card_type": credit,
        "payment_brand": "Brand",
    }
    reports = [
        REPORT | card | {"issuing_bank": bank_a},
        REPORT
        | card
        | {"issuing_bank": bank_b, "ticket_number": "NULL", "iva_value": "0,50"},
        REPORT | card | {"issuing_bank": bank_b, "payment_brand": " ", "created": None},
    ]
    collections = payment_collections_load(
        spark, write_extract(tmp_path, card_payments=reports * 2)
    )
    assert_rows(
        collections.select("order_key", "pay_date", "bank", "total"),
        [
            ("T2021-03-10 22:00:000000XX", date(2021, 3, 10), "Bank B", 10.0),
            ("ND2021-03-10 22:00:000000XX", date(2021, 3, 10), "Bank B", None),
            ("T0000XX", None, None, 10.0),
        ],
    )


def test_void_offsets_one_duplicate_charge_and_repeated_reports_are_ignored(
    spark, tmp_path
):
    sales = [
        REPORT | {"transaction_id": transaction_id} for transaction_id in (1, 2, 3)
    ]
    void = REPORT | {"transaction_id": 4, "transaction_type": "VOID"}
    duplicate_reports = [REPORT | {"transaction_id": 5, "ticket_number": "U"}] * 2
    charges = duplicate_charges(
        spark, write_extract(tmp_path, card_payments=[*sales, void, *duplicate_reports])
    )
    assert_rows(
        charges.select("ticket", "charges", "reversals", "owed"), [("T", 3, 1, 10)]
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a report file to the gateway's landing directory and returns that directory."""

    def write_report_file(reports: list[dict]) -> str:
        raw = RawTables(spark, write_extract(tmp_path, card_payments=reports))
        write_delimited(
            raw.read("card_payments").select(*FILE_COLUMNS), f"{tmp_path}/files"
        )
        return f"{tmp_path}/files"

    return write_report_file


def test_special_characters_round_trip_through_csv(spark, deliver, mart_dir):
    texts = [
        'say "hi", twice',
        "one\ntwo\r\nthree\r",
        "  padded ",
        "back\\",
        '\\"',
        '""',
        "#ñ😀",
        "NULL",
        "\t",
    ]
    ingest_payment_files(
        spark, deliver([REPORT | {"metadata": text} for text in texts]), mart_dir
    )
    stored = TableArea(spark, mart_dir).read("gateway_reports")
    assert_rows(
        stored.select("metadata", stored.created == REPORT["created"]),
        [(text, True) for text in texts],
    )


def test_files_are_ingested_exactly_once_across_restarts(spark, deliver, mart_dir):
    invalid_cases = {
        "NO_TIME": {"created": None, "ticket_number": None},
        "NO_TICKET": {"ticket_number": " "},
        "BAD_AMOUNT": {"iva_value": "0,50"},
        "BAD_CURRENCY": {"currency_code": "usd"},
    }
    with stopped_before_commit("rejected_reports"):
        ingest_payment_files(
            spark,
            deliver(
                [REPORT, *(REPORT | overrides for overrides in invalid_cases.values())]
            ),
            mart_dir,
        )
    landing_dir = deliver([REPORT])
    for _ in range(2):
        outcomes = ingest_payment_files(spark, landing_dir, mart_dir)
        assert_rows(
            outcomes.select("reason", "total"),
            [(None, 10)] * 2 + [(reason, None) for reason in invalid_cases],
        )
    rejected = TableArea(spark, mart_dir).read("rejected_reports")
    assert_rows(
        rejected.filter("reason = 'BAD_AMOUNT'").select("iva_value"), [("0,50",)]
    )


def test_ingest_rejects_truncated_record_and_fails_on_header_mismatch(
    spark, tmp_path, mart_dir
):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    (landing_dir / "short.csv").write_text(",".join(FILE_COLUMNS) + "\n7,T\n")
    assert_rows(
        ingest_payment_files(spark, str(landing_dir), mart_dir).select("reason"),
        [("MALFORMED",)],
    )
    (landing_dir / "reordered.csv").write_text(
        ",".join(reversed(FILE_COLUMNS)) + "\n7,T\n"
    )
    with pytest.raises(StreamingQueryException, match="header"):
        ingest_payment_files(spark, str(landing_dir), mart_dir)
