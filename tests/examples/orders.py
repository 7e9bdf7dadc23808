"""Examples for the order, seller and delivery jobs. Single bytes stand in for encrypted tax IDs."""

from datetime import UTC, date, datetime
from decimal import Decimal

from tests.examples import Example
from tests.support.billing import make_billing_tables
from tests.support.extracts import lookup_row


def order_row(order_no: str, **fields) -> dict:
    return {
        "vbeln": order_no,
        "posnr": "10",
        "matnr": "A",
        "erdat": "20210101",
    } | fields


def document_flow_row(
    preceding_doc: str, doc_category: str, subsequent_doc: str = "any", **fields
) -> dict:
    return {
        "vbelv": preceding_doc,
        "vbtyp_n": doc_category,
        "vbeln": subsequent_doc,
        "matnr": "A",
    } | fields


def web_order_version(
    code: str, pk: int, month: int = 1, modified_hour: int = 0, **fields
) -> dict:
    created_ts = datetime(2023, month, 1, tzinfo=UTC)
    return {
        "code": code,
        "pk": pk,
        "created_ts": created_ts,
        "modified_ts": created_ts.replace(hour=modified_hour),
    } | fields


STAFF = [
    {"kind": "STAFF", "partner_no": partner_no, "tax_id": tax_id, "erdat": created_on}
    for partner_no, tax_id, created_on in (
        ("9", b"\x01", "20200101"),
        ("10", b"\x01", "20210101"),
        ("3", None, ""),
        ("4", None, None),
    )
]

EXAMPLES = {
    "delivery_milestones": Example(
        {
            "order_lines": [
                order_row("O"),
                order_row("O", posnr="20", matnr="B"),
                order_row("O", posnr="30", matnr=None),
            ],
            "doc_flow": [
                *(document_flow_row("O", "J", delivery) for delivery in ("D1", "D2")),
                document_flow_row("O", "J", "D1", matnr=None),
                document_flow_row("D1", "X", erdat="20210102", erzet="230000"),
                document_flow_row("D2", "X", erdat="20210103", erzet="010203"),
                document_flow_row("D1", "8", erdat="00000000"),
                document_flow_row("D2", "8", erdat="20210230"),
                document_flow_row("O", "R", matnr="B", erdat="20210105"),
            ],
        },
        "posnr packed_on packed_time shipped_on delivered_on",
        [
            ("10", date(2021, 1, 3), "23:00:00", date(1900, 1, 1), None),
            ("20", None, None, None, date(2021, 1, 5)),
            ("30", None, None, None, None),
        ],
    ),
    "order_sellers": Example(
        {
            "order_lines": [
                order_row(
                    "rehired",
                    roles=[
                        {"parvw": "VE", "pernr": personnel_no}
                        for personnel_no in ("9", "10", "unknown")
                    ],
                ),
                order_row("other role", roles=[{"parvw": "AG", "pernr": "9"}]),
                order_row("no roles"),
            ],
            "partners": STAFF,
        },
        "vbeln seller_id",
        [
            ("rehired", "01"),
            ("rehired", None),
            ("other role", None),
            ("no roles", None),
        ],
    ),
    "seller_master_dedup": Example(
        {"partners": STAFF},
        "seller_id partner_no registered_on records",
        [("01", "10", date(2021, 1, 1), 2), (None, "3", None, 2)],
    ),
    "order_backlog": Example(
        make_billing_tables(
            {
                "invoice": {"fkimg": -1},
                "credit": {"vbtyp": "O"},
                "all": {"vgbel": "billed"},
            },
            vbtyp="M",
            vgbel="part",
            vgpos="10",
        )
        | {
            "order_lines": [
                order_row("part", kwmeng=3, netwr=10, erdat="20230420", abgru=""),
                order_row("untouched", kwmeng=1, erdat=""),
                order_row("billed", kwmeng=2),
                order_row("cancelled", kwmeng=1, zzestado="05"),
                order_row("rejected", kwmeng=1, abgru="Z1"),
            ]
        },
        "vbeln billed_qty open_qty open_net age_days",
        [("part", 1, 2, Decimal("6.67"), 10), ("untouched", 0, 1, None, None)],
    ),
    "carrier_lead_times": Example(
        {
            "order_lines": [order_row(order_no) for order_no in "abcde"],
            "doc_flow": [
                document_flow_row(order_no, "R", erdat=day)
                for order_no, day in zip(
                    "abcde",
                    ("20210101", "20210103", "20210104", "20210110", "20201231"),
                )
            ],
        },
        "carrier line_count mean_days median_days p90_days max_days",
        [(None, 4, 3.5, 2, 9, 9)],
    ),
    "delivery_promise": Example(
        {
            "web_orders": [
                *(
                    web_order_version(
                        code, 1, delivery_mode="van", address={"city": "G"}
                    )
                    for code in ("lost", "open", "due", "late")
                ),
                web_order_version("no tariff", 1),
            ],
            "order_lines": [
                order_row(code, bstnk=code) for code in ("open", "due", "late")
            ],
            "doc_flow": [
                document_flow_row("due", "R", erdat="20230104"),
                *(
                    document_flow_row("late", "R", erdat=f"2023010{day}")
                    for day in (2, 6)
                ),
            ],
            "lookups": [
                lookup_row("geo", code="G", zone="Z"),
                lookup_row("tariff", zone="Z", delivery_mode="van", max_days=3),
            ],
        },
        "code outcome days_late",
        [
            ("lost", "NOT_IN_ERP", None),
            ("open", "UNDELIVERED", None),
            ("due", "ON_TIME", 0),
            ("late", "LATE", 2),
        ],
    ),
    "web_order_funnel": Example(
        {
            "web_orders": [
                web_order_version("1", 1, 1, 2, status="PICKING"),
                web_order_version("1", 2, 1, 9, status="PICKING"),
                web_order_version("2", 3, 1, 5, status="PICKING"),
            ]
        },
        "status orders reached mean_hours",
        [
            ("PICKING", 2, 2, 3.5),
            *((status, 2, 0, None) for status in ("SHIPPED", "COMPLETED", "CANCELLED")),
        ],
    ),
    "web_account_cohorts": Example(
        {
            "web_orders": [
                *(
                    web_order_version(f"loyal {month}", month, month, user_pk=1)
                    for month in (1, 3)
                ),
                web_order_version("once", 4, user_pk=2),
                web_order_version("withdrawn", 5, 2, user_pk=2),
                web_order_version("withdrawn", 6, 2, 1, user_pk=2, status="CANCELLED"),
                web_order_version("too late", 7, 5, user_pk=2),
            ]
        },
        "months_since cohort_size active_accounts order_count repeat_accounts retention",
        [
            (0, 2, 2, 2, 0, 1),
            (1, 2, 0, 0, 0, 0),
            (2, 2, 1, 1, 1, 0.5),
            (3, 2, 0, 0, 1, 0),
        ],
    ),
    "order_fact_load": Example(
        {
            "order_lines": [
                order_row(
                    "O", kunnr="1", kwmeng=2, netwr=10, abgru="", bstdk="00000000"
                )
            ]
            * 2
            + [order_row("undated", erdat="")],
            "partners": [{"kind": "CUSTOMER", "partner_no": "1", "tax_id": b"\x02"}],
        },
        "vbeln order_date rejection_reason microsite customer_id qty net",
        [("O", date(1900, 1, 1), None, "M", "02", 2, 10)],
    ),
}
