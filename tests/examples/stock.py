"""Examples for the stock cost and balance jobs."""

from datetime import date
from decimal import Decimal

from tests.examples import Example
from tests.examples.sales import WEB_STORE


def cost_feed_row(name: str, matnr: str | None, fecha: str, amount, **fields) -> dict:
    return {"feed": name, "matnr": matnr, "fecha": fecha, "amount": amount} | fields


def goods_movement_row(posting_date: str, quantity: int, amount=None, **fields) -> dict:
    """Build a goods movement for one product: a purchase if the quantity is positive, otherwise a sale."""
    movement_type = (
        {"bwart": "101", "shkzg": "S"}
        if quantity > 0
        else {"bwart": "601", "shkzg": "H"}
    )
    key_fields = {"mblnr": "1", "werks": "W", "lgort": "L", "matnr": "A"}
    return (
        key_fields
        | movement_type
        | {"budat_mkpf": posting_date, "menge": abs(quantity), "dmbtr": amount}
        | fields
    )


EXAMPLES = {
    "stock_snapshots_conformed": Example(
        {
            "cost_feeds": [
                cost_feed_row("STOCK", "A", "20210230", 1),
                cost_feed_row("STOCK_HIST", None, "20201231", 2, legacy_id=7),
                cost_feed_row("STOCK_HIST", None, "20201231", 3),
                cost_feed_row("STOCK_HIST", None, "20210101", 4, legacy_id=7),
            ],
            "products": [
                {"matnr": "A", "legacy_id": 7},
                {"matnr": "B", "legacy_id": 7},
                {"matnr": "C"},
            ],
        },
        "matnr stock_date amount",
        [
            ("A", None, 1),
            ("A", date(2020, 12, 31), 2),
            ("B", date(2020, 12, 31), 2),
            (None, date(2020, 12, 31), 3),
        ],
    ),
    "unit_stock_cost": Example(
        {
            "cost_feeds": [
                cost_feed_row("STOCK", "A", "20210201", 2, quantity=3, **WEB_STORE),
                cost_feed_row("STOCK", "A", "20210228", 1, quantity=2, **WEB_STORE),
                cost_feed_row(
                    "STOCK", "A", "20210228", 9, quantity=1, werks="WC03", lgort="S1"
                ),
                *(
                    cost_feed_row(
                        "STOCK", "A", "20210301", amount, quantity=qty, **WEB_STORE
                    )
                    for amount, qty in ((-4, 2), (0, 1), (5, 0))
                ),
            ]
        },
        "month_end unit_cost",
        [(date(2021, 2, 28), Decimal("0.6666667")), (date(2021, 3, 31), -2)],
    ),
    "web_cost_source_pick": Example(
        {
            "cost_feeds": [
                *(
                    cost_feed_row("WEB_HIST", matnr, "20201231", 9)
                    for matnr in ("both", "history", "unknown now")
                ),
                *(
                    cost_feed_row("WEB", "both", "20201231", amount, land1="XX")
                    for amount in (0, 2)
                ),
                cost_feed_row("WEB", "unknown now", "20201231", None),
                cost_feed_row(
                    "WEB_HIST", "too early", "20201231", 1, src="PE", land1="PE"
                ),
                cost_feed_row("WEB", "no country", "20210101", 1, src="PE"),
            ]
        },
        "matnr land1 operational_cost cost_source reprocess_cost",
        [
            ("both", "EC", 2, "SAP", 2),
            ("history", "EC", None, "HISTORICO", 9),
            ("unknown now", "EC", None, "SAP", None),
        ],
    ),
    "web_cost_periods": Example(
        {
            "cost_feeds": [
                cost_feed_row("WEB", "A", f"2021010{day}", cost)
                for day, cost in ((1, 5), (3, 5), (4, None), (6, 7), (9, 5))
            ]
        },
        "valid_from valid_to cost days_seen",
        [
            (date(2021, 1, 1), date(2021, 1, 5), 5, 2),
            (date(2021, 1, 6), date(2021, 1, 8), 7, 1),
            (date(2021, 1, 9), None, 5, 1),
        ],
    ),
    "stock_daily_balance": Example(
        {
            "goods_movements": [
                goods_movement_row("20210101", 5, 50),
                goods_movement_row("20210101", -1, 10),
                goods_movement_row("20210105", -6),
                goods_movement_row("", 9),
            ]
        },
        "posted_on valid_to qty_change closing_qty closing_value",
        [
            (date(2021, 1, 1), date(2021, 1, 4), 4, 4, 40),
            (date(2021, 1, 5), None, -6, -2, 40),
        ],
    ),
    "stock_ageing": Example(
        {
            "goods_movements": [
                goods_movement_row("20200101", -7),
                *(
                    goods_movement_row(day, 5)
                    for day in (
                        "20210101",
                        "20220429",
                        "20220430",
                        "20230129",
                        "20230130",
                        "20230501",
                    )
                ),
                goods_movement_row("20210101", -1, matnr="short"),
            ]
        },
        "on_hand up_to_90 up_to_365 over_365 oldest_on",
        [(18, 5, 10, 3, date(2022, 4, 29))],
    ),
    "moving_average_cost": Example(
        {
            "goods_movements": [
                goods_movement_row("20210101", -2),
                goods_movement_row("20210102", 12, 24),
                goods_movement_row("20210103", 10, 40),
                goods_movement_row("20210103", -5),
                goods_movement_row("20210104", 1, 99, bwart="651"),
                goods_movement_row("20210101", -1, matnr="never bought"),
            ]
        },
        "matnr stock price issued_value",
        [("A", 16, 3, 15), ("never bought", -1, None, 0)],
    ),
    "stock_cover": Example(
        {
            "goods_movements": [
                *(
                    goods_movement_row(
                        "20200101", purchased_qty, matnr=str(purchased_qty)
                    )
                    for purchased_qty in (5, 90, 100, 110, 300)
                ),
                *(
                    goods_movement_row("20230401", -90, matnr=str(purchased_qty))
                    for purchased_qty in (90, 100, 110, 300)
                ),
            ]
        },
        "matnr cover_days verdict",
        [
            ("5", None, "NOT_SELLING"),
            ("90", None, "OUT_OF_STOCK"),
            ("100", 10, "LOW"),
            ("110", 20, "HEALTHY"),
            ("300", 210, "EXCESS"),
        ],
    ),
}
