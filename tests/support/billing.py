"""Builders for billing document test data."""


def billing_header(doc_number: str, src: str = "EC", **overrides) -> dict:
    return {
        "vbeln": doc_number,
        "src": src,
        "land1": src,
        "fkdat": "20210310",
    } | overrides


def billing_line(doc_number: str, src: str = "EC", cost=None, **overrides) -> dict:
    conditions = [{"kschl": "VPRS", "kwert": cost, "kwert_k": cost}]
    return {
        "vbeln": doc_number,
        "posnr": "10",
        "src": src,
        "fkimg": 2,
        "netwr": 10,
        "conditions": conditions,
    } | overrides


def make_billing_tables(sales: dict[str, dict], **defaults) -> dict[str, list[dict]]:
    """Build one header and one line per document number, by default with quantity 2, net value 10 and date 2021-03-10.

    Each override applies to the header or the line, whichever has a matching column.
    """
    return {
        "billing_headers": [
            billing_header(doc_number, **defaults | overrides)
            for doc_number, overrides in sales.items()
        ],
        "billing_lines": [
            billing_line(doc_number, **defaults | overrides)
            for doc_number, overrides in sales.items()
        ],
    }
