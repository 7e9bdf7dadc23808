"""Helpers for raw table extracts: sample data, corrupted copies of it, and small handwritten datasets."""

import random
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.settings import LIVE_TENANTS, SAMPLE_KEY
from tillhouse.sources.schemas import SCHEMAS

ENCRYPTED_VALUES_SQL = """
    SELECT unnest([tax_id, name1, email, phone]) AS value FROM partners
    UNION SELECT unnest([card_type, issuing_bank]) FROM card_payments
    UNION SELECT unnest([buyer.doc_number, address.phone]) FROM web_orders
"""


class Extract:
    """A folder of raw tables that can also be queried with DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)

    @cached_property
    def clear_texts(self) -> dict[bytes, str]:
        """Map each decryptable ciphertext to its plaintext. Uses Spark because DuckDB has no AES function."""
        encrypted_df = self.spark.createDataFrame(
            self.query(ENCRYPTED_VALUES_SQL)
        ).where("length(value) > 0")
        decrypted_df = encrypted_df.selectExpr(
            "value", f"string(try_aes_decrypt(value, '{SAMPLE_KEY}', 'ECB')) AS text"
        )
        return {
            bytes(value): text
            for value, text in decrypted_df.where("is_valid_utf8(text)").collect()
        }

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": ""}
        ) as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for table_path in Path(self.folder).glob("*.parquet"):
                conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
            if "clear_text(" in sql:
                plaintexts = self.clear_texts
                conn.create_function(
                    "clear_text",
                    lambda value: plaintexts.get(value),
                    ["BLOB"],
                    "VARCHAR",
                    null_handling="special",
                )
            return conn.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.query(sql).to_pylist()]


LOADED_AT = datetime(2023, 1, 1, tzinfo=UTC)


def lookup_row(kind: str, src: str = "EC", **fields) -> dict:
    return {"kind": kind, "src": src, kind: fields}


def encrypt_texts(
    spark: SparkSession, *texts: str, key: str = SAMPLE_KEY
) -> list[bytes]:
    """Encrypt strings with AES-ECB, as the source systems do."""
    encrypted_cols = (
        F.aes_encrypt(F.lit(text), F.lit(key), F.lit("ECB")) for text in texts
    )
    return [bytes(value) for value in spark.range(1).select(*encrypted_cols).first()]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write raw table rows to Parquet. Metadata defaults to the live EC tenant; other omitted columns are null."""
    defaults = {"src": "EC", "spras": "S", "loaded_at": LOADED_AT}
    records = [
        defaults | {"mandt": LIVE_TENANTS[row.get("src", "EC")], "row_id": i} | row
        for i, row in enumerate(rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


# Columns that the source systems always populate, and tables in which they may deliver duplicate rows.
NON_NULL_COLUMNS = {
    "billing_headers": "src mandt vbeln loaded_at",
    "billing_lines": "src mandt vbeln posnr loaded_at",
    "order_lines": "src mandt vbeln posnr loaded_at",
    "doc_flow": "src mandt vbeln vbelv",
    "ledger_lines": "src mandt belnr bukrs buzei gjahr",
    "goods_movements": "src mandt mblnr mjahr zeile loaded_at",
    "cost_feeds": "src feed",
    "card_payments": "transaction_id loaded_at",
    "web_orders": "src code pk created_ts modified_ts loaded_at",
    "products": "src matnr",
    "partners": "src mandt kind partner_no",
    "lookups": "src mandt spras kind row_id",
}
TABLES_WITH_DUPLICATES = "billing_lines order_lines doc_flow ledger_lines goods_movements cost_feeds card_payments".split()

# Synthetic malformed and edge-case values for the tests.
EDGE_CASE_DATES = [
    "00000000",
    "00000101",
    "20210230",
    "2021011",
    "20210101\n",
    "00010101",
    "15821010",
    "99991231",
]
BAD_TEXTS = ["", " ", "NULL", "1.5 ", "12,50", "1e3", "ñ’a", *EDGE_CASE_DATES]
BAD_CIPHERTEXTS = [b"", b"short", bytes(16)]
EDGE_CASE_AMOUNTS = [
    Decimal(text) for text in ("0", "-1", "1", "0.50", "-0.01", "-7.25", "9999.99")
]


def corrupt_extract(
    source: Path, target: Path, seed: int = 7, fraction: float = 0.06
) -> None:
    """Copy an extract, replacing a fraction of its values with null, another row's value or an edge case."""
    rng = random.Random(seed)
    edge_cases = {
        str: BAD_TEXTS,
        bytes: BAD_CIPHERTEXTS,
        Decimal: EDGE_CASE_AMOUNTS,
        int: [0, -1, 1],
    }

    def corrupt(value, other):
        if rng.random() < fraction:
            return rng.choice(
                [None, other, other, rng.choice(edge_cases.get(type(value), [None]))]
            )
        if isinstance(value, dict):
            return {
                name: corrupt(field, (other or value)[name])
                for name, field in value.items()
            }
        if isinstance(value, list):
            return [corrupt(element, rng.choice(other or value)) for element in value]
        return value

    for table, required in NON_NULL_COLUMNS.items():
        original = pq.read_table(source / f"{table}.parquet")
        rows = original.to_pylist()
        result = []
        corrupted_by_row = {}
        for i, row in enumerate(rows):
            other = rows[i - rng.randrange(min(40, len(rows)))]
            corrupted = row | {
                name: corrupt(row[name], other[name])
                for name in row
                if name not in required.split()
            }
            # Duplicate rows must remain identical after corruption.
            corrupted = corrupted_by_row.setdefault(repr(row), corrupted)
            result += [corrupted] * (
                3 if table in TABLES_WITH_DUPLICATES and rng.random() < fraction else 1
            )
        rng.shuffle(result)
        pq.write_table(
            pa.Table.from_pylist(result, original.schema), target / f"{table}.parquet"
        )
