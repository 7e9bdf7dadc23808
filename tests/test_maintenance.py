"""Tests for jobs that update a stored table in place: key rotation, price correction and order upserts."""

from datetime import UTC, datetime
from itertools import permutations

import pytest

from tests.support.compare import assert_rows
from tests.support.extracts import encrypt_texts, write_extract
from tests.support.stops import stopped_before_commit
from tillhouse import TableArea
from tillhouse.maintenance.key_rotation import cipher_key_rotation
from tillhouse.orders.price_correction import price_correction_merge
from tillhouse.orders.web_versions import web_order_upsert
from tillhouse.settings import SAMPLE_KEY

# Dummy encryption key, for tests only.
NEW_KEY = "made-up-test-key"


def test_rotation_reencrypts_valid_values_and_quarantines_corrupt_rows(
    spark, tmp_path, mart_dir
):
    old_ciphertext, old_empty = encrypt_texts(spark, "Ñu", "")
    new_ciphertext, new_empty = (
        value.hex().upper() for value in encrypt_texts(spark, "Ñu", "", key=NEW_KEY)
    )
    # The second partner's email and phone are deliberately corrupt.
    partners = [
        {"partner_no": "1", "tax_id": old_ciphertext, "name1": old_empty},
        {
            "partner_no": "2",
            "tax_id": old_ciphertext,
            "email": b"damaged",
            "phone": b"",
        },
    ]
    rotated = cipher_key_rotation(
        spark, write_extract(tmp_path, partners=partners), mart_dir, SAMPLE_KEY, NEW_KEY
    )
    assert_rows(
        rotated.drop("kind", "src", "mandt"),
        [
            ("1", new_ciphertext, new_empty, None, None, 0),
            ("2", new_ciphertext, None, None, None, 2),
        ],
    )
    quarantine = TableArea(spark, mart_dir).read("damaged_partners")
    assert_rows(
        quarantine.select("partner_no", "tax_id", "email"),
        [("2", old_ciphertext, b"damaged")],
    )


def test_rotated_values_decrypt_to_original_plaintext(spark, soiled):
    decrypt_expr = f"string(aes_decrypt(unhex(email), '{NEW_KEY}', 'ECB'))"
    rotated = cipher_key_rotation(spark, soiled.folder, new_key=NEW_KEY).selectExpr(
        "src", "partner_no", decrypt_expr
    )
    assert_rows(
        rotated, soiled.rows("SELECT src, partner_no, clear_text(email) FROM partners")
    )


def test_price_merge_skips_ambiguous_prices_and_is_idempotent(
    spark, tmp_path, mart_dir
):
    lines = [
        ("uncosted", "A", 0),
        ("costed", "A", 9),
        ("ambiguous", "B", None),
        ("no product", None, None),
    ]
    prices = [("A", 3), ("A", 3), ("A", 0), ("B", 4), ("B", 5), (None, 6)]
    raw_dir = write_extract(
        tmp_path,
        order_lines=[
            {"vbeln": name, "matnr": matnr, "kwmeng": 2, "wavwr": cost}
            for name, matnr, cost in lines
        ],
        cost_feeds=[
            {"feed": "PRICE", "werks": "WC03", "matnr": matnr, "amount": price}
            for matnr, price in prices
        ],
    )
    for _ in range(2):
        assert_rows(
            price_correction_merge(spark, raw_dir, mart_dir).select(
                "vbeln", "cost", "updated"
            ),
            [
                ("uncosted", 6, True),
                ("costed", 9, False),
                ("ambiguous", None, False),
                ("no product", None, False),
            ],
        )
    assert_rows(
        TableArea(spark, mart_dir).read("ambiguous_prices").select("matnr", "amount"),
        [("B", 4), ("B", 5)],
    )


def start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)


VERSIONS = [
    {"code": "1", "pk": 3, "modified_ts": start_of_year(2019), "status": "older"},
    {
        "code": "1",
        "pk": 1,
        "modified_ts": start_of_year(2020),
        "status": "loses the tie",
    },
    {"code": "1", "pk": 2, "modified_ts": start_of_year(2020), "status": None},
]


@pytest.mark.parametrize("years", list(permutations([2020, 2021, 2022]))[::2])
def test_upsert_keeps_latest_version_regardless_of_load_year(spark, tmp_path, years):
    orders = [
        version | {"loaded_at": start_of_year(year)}
        for version, year in zip(VERSIONS, years, strict=True)
    ]
    current = web_order_upsert(spark, write_extract(tmp_path, web_orders=orders))
    assert_rows(current.select("pk", "status"), [(2, None)])


def test_upsert_resumes_from_first_uncommitted_year(spark, tmp_path, mart_dir):
    orders = [
        version | {"loaded_at": start_of_year(2020 + offset)}
        for offset, version in enumerate(VERSIONS)
    ]
    web_order_upsert(spark, write_extract(tmp_path, web_orders=orders[:1]), mart_dir)
    raw_dir = write_extract(tmp_path, web_orders=orders)
    with stopped_before_commit("current_web_orders"):
        web_order_upsert(spark, raw_dir, mart_dir)
    assert_rows(web_order_upsert(spark, raw_dir, mart_dir).select("pk"), [(2,)])
    assert TableArea(spark, mart_dir).table(
        "current_web_orders"
    ).version().number == len(orders)
