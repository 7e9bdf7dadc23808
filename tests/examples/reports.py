"""Examples for the audit and report jobs. Single bytes stand in for encrypted tax IDs."""

from datetime import date
from decimal import Decimal

from tests.examples import Example
from tests.examples.sales import SOL_RATE
from tests.support.billing import make_billing_tables, billing_header, billing_line
from tests.support.extracts import lookup_row

MARCH = date(2021, 3, 1)
SINGLE_FAILURE_CHECKS = (
    "no_header",
    "bad_date",
    "no_sign_rule",
    "dangling_order",
    "null_measure",
    "repeated",
)


def payment_row(
    ticket: str,
    net: str,
    transaction_id: int = 1,
    transaction_type: str = "SALE",
    status: str = "APPROVAL",
) -> dict:
    base_fields = {"transaction_type": transaction_type, "transaction_status": status}
    return base_fields | {
        "ticket_number": ticket,
        "transaction_id": transaction_id,
        "subtotal_iva": net,
        "iva_value": "1",
    }


def ledger_row(
    order_no: str, line_item: str, amount: int, debit_credit: str = "S"
) -> dict:
    cost_of_goods = {"posn2": "1", "hkont": "51", "matnr": "A", "werks": "W"}
    return cost_of_goods | {
        "belnr": order_no,
        "buzei": line_item,
        "vbel2": order_no,
        "dmbtr": amount,
        "shkzg": debit_credit,
    }


EXAMPLES = {
    "billing_quality_audit": Example(
        {
            "billing_headers": [
                billing_header("good", fkart="F"),
                billing_header("bad", fkdat="20210230"),
            ],
            "billing_lines": [billing_line("good", matnr="A", werks="W", cost=1)] * 2
            + [
                billing_line("bad", vgbel="O"),
                billing_line("lost", netwr=None),
            ],
            "products": [{"matnr": "A"}],
            "lookups": [
                lookup_row("sign_rule", fkart="F"),
                lookup_row("centre", werks="W"),
            ],
        },
        "check_name checked failed",
        [(name, 3, 1) for name in SINGLE_FAILURE_CHECKS]
        + [(name, 3, 2) for name in ("unknown_product", "unknown_centre", "no_cost")],
    ),
    "cost_ledger_audit": Example(
        make_billing_tables(
            {name: {"vgbel": name} for name in ("matched", "credited", "unposted")},
            vtweg="50",
            vgpos="1",
            matnr="A",
            werks="W",
        )
        | {
            "ledger_lines": [ledger_row("matched", "1", 3)] * 2
            + [
                ledger_row("credited", "1", 5),
                ledger_row("credited", "2", 1, "H"),
                ledger_row("open", "1", 2),
            ]
        },
        "order_no sales_cost postings ledger_cost difference outcome",
        [
            ("matched", 3, 1, 3, 0, "MATCHED"),
            ("credited", 6, 2, 4, 2, "DIFFERENT"),
            ("unposted", 0, 0, None, 0, "NOT_POSTED"),
            ("open", None, 1, 2, -2, "NOT_BILLED"),
        ],
    ),
    "missing_rate_report": Example(
        make_billing_tables(
            {
                "before": {"fkdat": "20210309"},
                "quoted": {"fkdat": "20210310"},
                "sol": {"waerk": "PEN"},
                "dollar": {"waerk": "USD"},
            },
            src="PE",
            fkdat="20210312",
        )
        | {"lookups": SOL_RATE},
        "sale_date line_count usd_lines usd_net last_quote_on",
        [
            (date(2021, 3, 9), 1, 0, 0, None),
            (date(2021, 3, 12), 2, 1, 10, date(2021, 3, 10)),
        ],
    ),
    "late_arrival_profile": Example(
        make_billing_tables(
            {
                "early": {"fkdat": "20230102"},
                "a week late": {"fkdat": "20221225"},
                "undated": {"fkdat": ""},
            }
        ),
        "window_days line_count missed missed_share",
        [(days, 2, 1, 0.5) for days in (0, 1, 3)]
        + [(days, 2, 0, 0) for days in (7, 15, 30, 60, 90, 180)],
    ),
    "payment_order_reconciliation": Example(
        {
            "order_lines": [
                {"vbeln": name, "zzidpago": name, "netwr": 10, "mwsbp": 1}
                for name in ("paid", "refunded", "unpaid", "NULL")
            ],
            "card_payments": [
                *(payment_row("paid", net) for net in ("10", "9")),
                payment_row("refunded", "10"),
                payment_row("refunded", "2", 2, "REFUND"),
                payment_row("unpaid", "10", status="DECLINED"),
                payment_row("stray", "12,50"),
            ],
        },
        "ticket ordered collected outcome",
        [
            ("paid", 11, 11, "MATCHED"),
            ("refunded", 11, 8, "DIFFERENT"),
            ("unpaid", 11, None, "NO_PAYMENT"),
            ("stray", None, 1, "NO_ORDER"),
        ],
    ),
    "sales_by_concept": Example(
        {
            "billing_headers": [billing_header("1"), billing_header("2")],
            "billing_lines": [
                billing_line("1", werks="A"),
                billing_line("1", posnr="20", werks="B"),
                billing_line("2", werks="A"),
                billing_line("2", posnr="20"),
            ],
            "lookups": [
                lookup_row("centre", werks=werks, concept="Outlet") for werks in "AB"
            ],
        },
        "month_start concept tickets centres qty net tax average_ticket",
        [
            (MARCH, "Outlet", 2, 2, 6, 30, 0, 15),
            (MARCH, "NO DEFINIDO", 1, 0, 2, 10, 0, 10),
        ],
    ),
    "sales_per_square_metre": Example(
        make_billing_tables(
            {"1": {}, "2": {}, "elsewhere": {"werks": "B"}, "nowhere": {"werks": None}},
            werks="A",
        )
        | {
            "lookups": [
                lookup_row("centre", werks="A", origin="SAP"),
                *(
                    lookup_row(
                        "area", feed="OWN", werks="A", anio=2021, mes=3, metros=area
                    )
                    for area in (5, 8)
                ),
            ]
        },
        "werks net metros net_per_metre",
        [("A", 20, 8, 2.5), ("B", 10, None, None)],
    ),
    "margin_rollup": Example(
        make_billing_tables({"known": {"matnr": "A", "cost": 5}, "unknown": {}})
        | {"products": [{"matnr": "A", "grp1": "R", "brand": "X"}]},
        "depth sale_year product_group brand net margin margin_rate",
        [
            (3, 2021, "R", "X", 10, 5, 0.5),
            (3, 2021, None, None, 10, 10, 1),
            (2, 2021, "R", None, 10, 5, 0.5),
            (2, 2021, None, None, 10, 10, 1),
            (1, 2021, None, None, 20, 15, 0.75),
            (0, None, None, None, 20, 15, 0.75),
        ],
    ),
    "store_year_over_year": Example(
        make_billing_tables(
            {
                day: {"fkdat": day, "netwr": net}
                for day, net in (
                    ("20200311", 4),
                    ("20210210", 1),
                    ("20210211", 2),
                    ("20210310", 10),
                )
            },
            werks="A",
            waerk="USD",
        ),
        "net month_to_date trailing_28 net_last_year growth",
        [
            (4, 4, 4, None, None),
            (1, 1, 1, None, None),
            (2, 3, 3, None, None),
            (10, 10, 12, 4, 1.5),
        ],
    ),
    "like_for_like_sales": Example(
        make_billing_tables(
            {
                "last year": {"fkdat": "20200301", "netwr": 8},
                "this year": {},
                "new shop": {"werks": "B"},
            },
            werks="A",
            waerk="USD",
        ),
        "month_start centres net comparable_centres growth",
        [(date(2020, 3, 1), 1, 8, 0, None), (MARCH, 2, 20, 1, 0.25)],
    ),
    "sales_usd_consolidated": Example(
        make_billing_tables(
            {
                "before any quote": {"fkdat": "20210309"},
                "later": {"fkdat": "20210331", "netwr": Decimal("0.10")},
                "dollars": {"waerk": "USD"},
            },
            src="PE",
            waerk="PEN",
        )
        | {"lookups": SOL_RATE},
        "line_count unconverted net_usd",
        [(3, 1, Decimal("10.03"))],
    ),
    "product_return_rates": Example(
        make_billing_tables(
            {
                "sale": {"vbtyp": "M", "fkimg": 8, "sfakn": None},
                "soon": {"fkdat": "20210311", "fkimg": -1},
                "later": {"fkdat": "20210314", "fkimg": 1},
                "of no invoice": {"sfakn": "soon"},
                "other product": {"matnr": "B", "fkdat": ""},
            },
            matnr="A",
            vbtyp="O",
            sfakn="sale",
        ),
        "matnr sold returned return_rate mean_days",
        [("A", 8, 2, 0.25, 2.5), ("B", 0, 2, None, None)],
    ),
    "customer_value": Example(
        make_billing_tables(
            {
                "1": {"kunrg": "1"},
                "2": {"kunrg": "1", "fkdat": "20230420"},
                "3": {"kunrg": "2", "fkdat": "20230430", "netwr": 20},
            }
        )
        | {
            "partners": [
                {"kind": "CUSTOMER", "partner_no": str(n), "tax_id": bytes([n])}
                for n in (1, 2)
            ]
        },
        "customer_id recency_days documents net r_score f_score m_score",
        [("01", 10, 2, 20, 1, 3, 1), ("02", 0, 1, 20, 3, 1, 1)],
    ),
    "discount_response": Example(
        make_billing_tables(
            {
                str(n): {
                    "fkimg": 1 + n % 2,
                    "conditions": [{"kschl": "ZED1", "kwert": -5 * (n % 2)}],
                }
                for n in range(32)
            },
            **{"vbtyp": "M", "vtweg": "10", "matnr": "A", "kzwi1": 10},
        )
        | {"products": [{"matnr": "A", "brand": "X"}]},
        "brand line_count mean_discount intercept slope",
        [("X", 32, 0.25, 1, 2)],
    ),
}
