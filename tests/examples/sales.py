"""Examples for the business rules of the sales fact table."""

from tests.examples import Example
from tests.support.billing import make_billing_tables, billing_header, billing_line
from tests.support.extracts import lookup_row

WEB_STORE = {"werks": "WC03", "lgort": "PR01"}
SOL_RATE = [
    lookup_row(
        "rate", "PE", kurst="M", fcurr="USD", tcurr="PEN", gdatu="79789689", ukurs=4
    ),
    lookup_row("country", "PE", land1="PE", waers="PEN", landx50="Peru"),
]
EC_STORES = [
    *(lookup_row("centre", werks=werks, land1="EC") for werks in ("MWEC", "SHOP")),
    lookup_row("centre", werks="WC03", land1="EC", vtweg="50"),
    lookup_row("centre", werks="TILL", land1="EC", local_type="A"),
    lookup_row("centre", werks="LIMA", land1="PE"),
    *(
        lookup_row("storage", werks=werks, lgort="PR01")
        for werks in ("WC03", "MWEC", "TILL")
    ),
    *(lookup_row("storage", werks=werks, lgort="S1") for werks in ("SHOP", "LIMA")),
]

EXAMPLES = {
    "store_assignment_ec": Example(
        make_billing_tables(
            {
                "marketplace": {"werks": "MWEC", "fkart": "ZFET"},
                "depot": {"werks": "WD03"},
                "by type": {"fkart": "ZFET"},
                "web cancellation": {"fkart": "ZANF", "vtweg": "50"},
                "shop cancellation": {"fkart": "ZANF", "vtweg": "10"},
                "web return": {"fkart": "ZTNE", "vtweg": "50"},
                "till": {"werks": "TILL", "fkart": "ZTKF"},
                "other till": {"fkart": "ZTKF"},
                "no storage": {"lgort": ""},
                "unlisted": {"lgort": "S9"},
                "foreign centre": {"werks": "LIMA"},
                "foreign header": {"land1": "PE"},
            },
            werks="SHOP",
            lgort="S1",
        )
        | {"lookups": EC_STORES},
        "vbeln werks lgort",
        [
            ("marketplace", "WC03", "PR01"),
            ("depot", "MWEC", "PR01"),
            ("by type", "MWEC", "PR01"),
            ("web cancellation", "MWEC", "PR01"),
            ("shop cancellation", "SHOP", "S1"),
            ("web return", "WC03", "PR01"),
            ("till", "TILL", "PR01"),
            ("other till", "SHOP", "S1"),
            ("no storage", "SHOP", "ND"),
            ("unlisted", None, None),
            ("foreign centre", None, None),
            ("foreign header", None, None),
        ],
    ),
    "cost_cascade_pe": Example(
        make_billing_tables(
            {
                "web centre": {"werks": "WEB", "cost": 9},
                "pending": {},
                "zero": {"cost": 0},
                "no units": {"fkimg": None},
                "billed": {"cost": 9},
                "no buyer": {"kunag": None},
                "service": {"matnr": "service"},
                "zero units": {"matnr": "unpriced", "fkimg": 0},
                "unpriced": {"matnr": "unpriced"},
                "no cost": {"cost": None},
            },
            **{
                "src": "PE",
                "land1": "BO",
                "werks": "SHOP",
                "lgort": "S1",
                "waerk": "BOB",
                "kunag": "1",
            },
            matnr="priced",
            cost=-1,
        )
        | {
            "products": [
                {"src": "PE", "matnr": matnr, "grp1": product_group}
                for matnr, product_group in (
                    ("priced", "R"),
                    ("unpriced", "R"),
                    ("service", "S"),
                )
            ],
            "cost_feeds": [
                {
                    "src": "PE",
                    "feed": "PRICE",
                    "matnr": "priced",
                    "werks": werks,
                    "amount": amount,
                }
                for werks, amount in (
                    ("ETB1", 3),
                    ("ETB1", 4),
                    ("ETB1", 0),
                    ("ETR1", 50),
                    ("SHOP", 60),
                )
            ],
            "lookups": [
                lookup_row("centre", "PE", werks="WEB", vtweg="50"),
                lookup_row("centre", "PE", werks="ETB1", land1="BO"),
                lookup_row("centre", "PE", werks="ETR1", land1="PE"),
            ],
        },
        "vbeln cost",
        [
            ("web centre", 0),
            ("pending", 8),
            ("zero", 8),
            ("no units", None),
            ("billed", 9),
            ("no buyer", -1),
            ("service", 0),
            ("zero units", 0),
            ("unpriced", -1),
            ("no cost", None),
        ],
    ),
    "web_cost_ec": Example(
        make_billing_tables(
            {
                "sold": {},
                "returned": {"fkart": "CREDIT"},
                "no units": {"fkimg": None},
                "zero units": {"fkimg": 0},
                "service": {"matnr": "S"},
                "day without cost": {"fkdat": "20210311"},
                "too early": {"fkdat": "20200101"},
                "shop": {"werks": "SHOP", "lgort": "S1"},
            },
            **WEB_STORE,
            matnr="A",
            cost=8,
        )
        | {
            "products": [{"matnr": "A", "grp": "R"}, {"matnr": "S", "grp": "S"}],
            "cost_feeds": [
                {"feed": "WEB", "matnr": matnr, "fecha": "20210310", "amount": 3}
                for matnr in "AS"
            ],
            "lookups": [
                *EC_STORES,
                lookup_row("sign_rule", fkart="CREDIT", qty_sign=-1, value_sign=-1),
            ],
        },
        "vbeln web_cost web_unit_cost",
        [
            ("sold", 6, 3),
            ("returned", -6, -3),
            ("no units", None, 0),
            ("zero units", 0, 0),
            ("service", 0, 0),
            ("day without cost", None, None),
            ("too early", -1, -1),
            ("shop", 8, 4),
        ],
    ),
    "cost_basis_summary": Example(
        make_billing_tables(
            {"shop": {"werks": "SHOP", "lgort": "S1"}, "web": {}, "free": {"fkimg": 0}},
            **WEB_STORE,
            cost=8,
        )
        | {"lookups": EC_STORES},
        "cost_basis line_count net cost",
        [("BILLED", 1, 10, 8), ("NOT_FOUND", 1, 10, 0), ("NO_GOODS", 1, 10, 0)],
    ),
    "microsite_attribution": Example(
        make_billing_tables(
            {
                "on the cut-off": {"fkdat": "20220420"},
                "after it": {},
                "ordered before it": {"vgbel": "old"},
                "undated order": {"vgbel": "undated", "fkdat": "20200101"},
                "unknown product ordered": {"vgbel": "undated", "matnr": "X"},
                "unknown product": {"matnr": "X"},
                "PE on its cut-off": {"src": "PE", "fkdat": "20200420"},
                "PE after it": {"src": "PE", "fkdat": "20200421"},
                "PE unknown product": {"src": "PE", "aubel": "any", "matnr": "X"},
            },
            matnr="A",
            vgpos="10",
            fkdat="20220421",
        )
        | {
            "products": [
                {"matnr": "A", "microsite": "E"},
                {"src": "PE", "matnr": "A", "microsite": "P"},
            ],
            "order_lines": [
                {"vbeln": "old", "posnr": "10", "bstdk": "20220420"},
                {"vbeln": "undated", "posnr": "10"},
            ],
        },
        "vbeln microsite",
        [
            ("on the cut-off", "M"),
            ("after it", "E"),
            ("ordered before it", "M"),
            ("undated order", "E"),
            ("unknown product ordered", "M"),
            ("unknown product", None),
            ("PE on its cut-off", "M"),
            ("PE after it", "P"),
            ("PE unknown product", None),
        ],
    ),
    "wholesale_split": Example(
        make_billing_tables(
            {
                "yes": {},
                "type": {"fkart": "F"},
                "centre": {"werks": "cp01"},
                "none": {"werks": None},
                "BO": {"land1": "BO"},
            },
            src="PE",
            fkart="S1",
            werks="CP01",
            cost=4,
        )
        | {
            "lookups": [
                lookup_row("sign_rule", "PE", fkart="S1", qty_sign=1, value_sign=1)
            ]
        },
        "vbeln wholesale wholesale_qty wholesale_net wholesale_cost wholesale_real_cost",
        [
            ("yes", True, 2, 10, 4, 4),
            *((vbeln, False, 0, 0, 0, 0) for vbeln in ("type", "centre", "none", "BO")),
        ],
    ),
    "sales_labels": Example(
        make_billing_tables(
            {
                "EC": {"werks": "T", "lgort": "S001"},
                "PE": {"src": "PE"},
                "next day": {"src": "PE", "fkdat": "20210311"},
            },
            matnr="A",
        )
        | {
            "products": [
                {"matnr": "A", "grp1": "S", "grp_name": "x"},
                {"src": "PE", "matnr": "A", "grp_name": "Shoes"},
            ],
            "lookups": [
                *SOL_RATE,
                *(
                    lookup_row(
                        "centre", werks="T", land1="EC", name=name, concept="Outlet"
                    )
                    for name in ("Old", "New")
                ),
                *(
                    lookup_row("storage", werks="T", lgort="S001", lgobe=name)
                    for name in ("b", "a")
                ),
            ],
        },
        "vbeln centre_name store_name store_type group_name country_name rate",
        [
            ("EC", "New", "b", "Outlet", "SERVICIOS", None, 1),
            ("PE", None, None, None, "Shoes", "Peru", 4),
            ("next day", None, None, None, "Shoes", "Peru", None),
        ],
    ),
    "invoice_totals_pe": Example(
        {
            "billing_headers": [billing_header("1", "PE", land1="BO")],
            "billing_lines": [
                billing_line("1", "PE", fkimg=3, mwsbp=2, kzwi1=20, kzwi2=10),
                billing_line(
                    "1", "PE", posnr="20", fkimg=0, mwsbp=2, kzwi1=60, kzwi2=45
                ),
            ],
        },
        "line_count qty net cost invoice_value unit_value summed_ratios overall_ratio",
        [(2, 3, 20, None, 24, 6, 0.75, 0.3125)],
    ),
    "sales_order_details": Example(
        make_billing_tables(
            {
                "web": {"vtweg": "50", "vgbel": "O", "vgpos": "10"},
                "shop": {},
                "PE": {"src": "PE"},
            },
            matnr="A",
            werks="W",
            cost=8,
        )
        | {
            "order_lines": [
                {
                    "vbeln": "O",
                    "posnr": "10",
                    "zzestado": "03",
                    "werks": "W",
                    "bstnk": "C",
                }
            ],
            "ledger_lines": [
                {
                    "vbel2": "O",
                    "posn2": "10",
                    "matnr": "A",
                    "werks": "W",
                    "hkont": "5",
                    "dmbtr": 3,
                }
            ],
            "web_orders": [
                {
                    "code": "C",
                    "address": {"province": "G1"},
                    "entries": [{}, {"pickup": "P"}],
                }
            ],
            "products": [{"matnr": "A", "microsite": "E"}],
            "lookups": [
                lookup_row("label", domname="STATUS", code="03", ddtext="Sent"),
                lookup_row("centre", werks="W", name="Depot"),
                lookup_row("pickup", code="P", province="G2", district="G2"),
                *(
                    lookup_row("geo", code=code, name=name)
                    for code, name in (("G1", "North"), ("G2", "Centre"))
                ),
            ],
        },
        "vbeln order_status_text order_centre_name order_province order_district product_microsite real_unit_cost",
        [
            ("web", "Sent", "Depot", "North", "Centre", "E", 1.5),
            ("shop", None, None, None, None, "E", 4),
            ("PE", None, None, None, None, None, None),
        ],
    ),
}
