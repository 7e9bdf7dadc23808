"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_final_plan
from tests.support.frames import evaluate
from tillhouse import DateWindow, RawTables
from tillhouse.functions import dates, money, signs, text
from tillhouse.functions.cipher import Cipher
from tillhouse.settings import SAMPLE_KEY


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Provide a function asserting that an expression maps each input (a scalar or tuple) to its expected result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, schema_ddl: str, cases: dict) -> None:
        rows = [value if isinstance(value, tuple) else (value,) for value in cases]
        assert (
            dict(zip(cases, evaluate(spark, expression, schema_ddl, rows), strict=True))
            == cases
        )

    return assert_cases


def test_erp_date_parses_only_valid_eight_digit_dates(check):
    valid = {
        "20200229": date(2020, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
        "15821010": date(1582, 10, 10),
    }
    invalid = ["00000000", "00000101", "20210230", "", None]
    invalid += ["2021011", "202101011", " 20210101", "20210101\n", "２0210101"]
    check(dates.erp_date("x"), "x string", valid | dict.fromkeys(invalid))


def test_unset_date_maps_to_placeholder(check):
    check(
        dates.erp_date_or_unset("x"),
        "x string",
        {"00000000": date(1900, 1, 1), "20210230": None, None: None},
    )


def test_parses_numeric_dates(check):
    cases = {
        20211115: date(2021, 11, 15),
        10101: date.min,
        202111150: None,
        -20211115: None,
        20211301: None,
    }
    check(dates.parse_numeric_date("x"), "x int", cases)


def test_erp_date_in_window_includes_bounds_and_excludes_invalid_dates(check):
    in_window = dates.erp_date_in_window(
        "x", DateWindow(date(2021, 2, 1), date(2021, 3, 1))
    )
    check(
        in_window,
        "x string",
        {
            "20210131": False,
            "20210201": True,
            "20210230": False,
            "20210301": True,
            None: False,
        },
    )


def test_format_erp_time_splits_by_position(check):
    check(
        dates.format_erp_time("x"),
        "x string",
        {"235959": "23:59:59", "": "::", "123": "12:3:", None: None},
    )


def test_timestamps_are_interpreted_in_utc(check):
    late = datetime(2022, 9, 24, 23, 30, 5, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 3, 0, 0, 1, tzinfo=UTC)
    check(
        dates.utc_date("x"),
        "x timestamp",
        {late: date(2022, 9, 24), pre_epoch: date(1969, 12, 31)},
    )
    check(
        dates.format_time_at_offset("x", -5),
        "x timestamp",
        {late: "18:30:05", pre_epoch: "22:00:00", None: None},
    )


def test_parses_amount_strings(check):
    valid = {
        " 12.5 ": D("12.50"),
        "-3": D(-3),
        "9999999999999.99": D("9999999999999.99"),
    }
    invalid = [
        "NULL",
        "",
        "12,50",
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e3",
        "\t1",
        "1\n",
        "1" * 14,
        None,
    ]
    check(money.parse_amount("x"), "x string", valid | dict.fromkeys(invalid))


def test_divide_half_up_rounds_ties_away_from_zero(check):
    cases = {
        (D("0.01"), D(2)): D("0.01"),
        (D("-0.01"), D(2)): D("-0.01"),
        (D(1), D(3)): D("0.33"),
        (D(1), D(0)): None,
    }
    check(money.divide_half_up("a", "b"), "a decimal(15,2), b decimal(13,3)", cases)


def test_prorate_is_exact_just_below_rounding_midpoint(check):
    cases = {
        (D("0.01"), D("4999999999.999"), D("9999999999.999")): D(0),
        (D("0.01"), D(1), D(2)): D("0.01"),
        (D("-0.03"), D(1), D(2)): D("-0.02"),
    }
    check(
        money.prorate("a", "part", "whole"),
        "a decimal(15,2), part decimal(24,3), whole decimal(13,3)",
        cases,
    )


def test_truncates_toward_zero(check):
    check(
        money.truncate("x", 3),
        "x decimal(12,5)",
        {D("12.34567"): D("12.345"), D("-12.34567"): D("-12.345")},
    )


def test_blank_and_placeholder_strings_become_null(check):
    check(
        text.null_if_blank("x"),
        "x string",
        {"NULL": None, "": None, "  ": None, " NULL": " NULL", "null": "null"},
    )


def test_force_sign_overrides_input_sign(check):
    cases = {
        (5, -1): -5,
        (-5, -1): -5,
        (-5, 1): 5,
        (-5, None): 5,
        (None, 0): 0,
        (None, 1): None,
    }
    check(signs.force_sign("x", "s"), "x int, s int", cases)


def test_multiply_sign_preserves_already_negative_credits(check):
    cases = {(5, -1, "F", 5): -5, (-5, -1, "F", -5): -5, (-5, -1, None, -5): -5}
    cases |= {(-5, -1, "N", -5): 5, (5, -1, "F", -1): 5}
    check(
        signs.multiply_sign("x", "s", "kind", "probe"),
        "x int, s int, kind string, probe int",
        cases,
    )


def test_cipher_round_trips_text_and_returns_null_for_corrupted_input(spark, check):
    cipher = Cipher(spark, SAMPLE_KEY)
    check(
        cipher.decrypt(cipher.encrypt("x")),
        "x string",
        {value: value for value in ("", " Ñandú 🙂", None)},
    )
    # Synthetic corrupted ciphertexts.
    check(cipher.decrypt("x"), "x binary", dict.fromkeys([b"", b"short", bytes(16)]))
    check(cipher.decrypt(cipher.encrypt("x")), "x binary", {b"\xff\xfe": None})


def test_cipher_key_is_not_exposed_in_query_plans(spark, tiny):
    decrypted_df = Cipher(spark, SAMPLE_KEY).decrypt_all(
        RawTables(spark, tiny.folder).read("partners")
    )
    counts_df = decrypted_df.groupBy(F.length("name1")).count()
    plan_text = (
        get_final_plan(counts_df) + counts_df._jdf.queryExecution().toString()
    ).lower()
    assert "aesdecrypt" in plan_text
    assert SAMPLE_KEY not in plan_text
    assert SAMPLE_KEY.encode().hex() not in plan_text


def test_rejects_invalid_key_length_without_exposing_key(spark):
    with pytest.raises(ValueError) as exc_info:
        Cipher(spark, "made-up")
    assert "made-up" not in str(exc_info.value)
