"""Deterministic AES encryption for personal data. Equal plaintexts give equal ciphertexts, so joins still work."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, named
from tillhouse.settings import check_cipher_key

BLOCK_MODE = "ECB"
PADDING = "PKCS"
BLOCK_BYTES = 16


def get_encrypted_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level binary columns, which all hold ciphertext by the mart's convention."""
    return [name for name, dtype in df.dtypes if dtype == "binary"]


class Cipher:
    """Encrypts and decrypts columns with a single key.

    The key is passed to queries as a scalar subquery. A literal would appear in every query plan
    and leak into event logs and error messages.
    """

    def __init__(self, spark: SparkSession, key: str | None):
        check_cipher_key(key)
        self._key = spark.createDataFrame(
            pa.table({"cipher_key": [key.encode()]})
        ).scalar()

    def encrypt(self, plaintext: ColumnOrName) -> Column:
        return F.aes_encrypt(plaintext, self._key, F.lit(BLOCK_MODE), F.lit(PADDING))

    def decrypt(self, ciphertext: ColumnOrName) -> Column:
        """Return the plaintext, or null if the ciphertext is corrupt."""
        plaintext = F.try_aes_decrypt(
            ciphertext, self._key, F.lit(BLOCK_MODE), F.lit(PADDING)
        )
        return F.when(
            F.length(ciphertext) > 0, F.try_validate_utf8(plaintext.cast("string"))
        )

    def if_readable(self, ciphertext: ColumnOrName) -> Column:
        """Return the ciphertext unchanged if it can be decrypted, otherwise null."""
        return F.when(self.decrypt(ciphertext).isNotNull(), as_column(ciphertext))

    def decrypt_all(self, df: DataFrame) -> DataFrame:
        """Replace every encrypted column with its plaintext."""
        return df.withColumns(
            {name: self.decrypt(named(name)) for name in get_encrypted_columns(df)}
        )
