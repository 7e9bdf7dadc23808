"""Encryption key rotation for a table's personal data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher, get_encrypted_columns
from tillhouse.functions.columns import named
from tillhouse.mart import Mart
from tillhouse.settings import SAMPLE_NEXT_KEY, resolve_cipher_key
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StoredTable


def rotate_key(
    df: DataFrame,
    old_cipher: Cipher,
    new_cipher: Cipher,
    target: StoredTable,
    quarantine: StoredTable,
) -> None:
    """Re-encrypt every encrypted column with the new key and overwrite `target`. Equal values stay equal.

    Values that fail to decrypt become null and are counted in the `damaged` column; the original rows are also
    copied to `quarantine`. Plaintext exists only inside an expression and is never written to a file.
    """
    encrypted_cols = get_encrypted_columns(df)
    rotated = df.withColumn("_before", F.struct("*")).withColumns(
        {
            name: new_cipher.encrypt(old_cipher.decrypt(named(name)))
            for name in encrypted_cols
        }
    )
    failure_flags = (
        (F.isnull(named(name)) & F.col("_before")[name].isNotNull()).cast("int")
        for name in encrypted_cols
    )
    flagged = rotated.withColumn("damaged", sum(failure_flags, F.lit(0)))
    # Re-encryption is the expensive step, so materialize it once for both outputs.
    materialized = materialize(
        flagged.withColumn("_before", F.when(F.col("damaged") > 0, F.col("_before")))
    )
    quarantine.overwrite(materialized.filter(F.col("damaged") > 0).select("_before.*"))
    target.overwrite(materialized.drop("_before"))


def cipher_key_rotation(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    cipher_key: str | None = None,
    new_key: str | None = None,
) -> DataFrame:
    """Write the partners re-encrypted with a new key, and return each partner's new ciphertexts as hex."""
    mart = Mart(spark, raw_dir, mart_dir)
    partners = mart.raw.read("partners")
    target = mart.table("rotated_partners")
    old_cipher = Cipher(spark, resolve_cipher_key(cipher_key, mart.is_trial))
    new_cipher = Cipher(
        spark, resolve_cipher_key(new_key, mart.is_trial, SAMPLE_NEXT_KEY)
    )
    rotate_key(partners, old_cipher, new_cipher, target, mart.table("damaged_partners"))
    hex_cols = (F.hex(name).alias(name) for name in get_encrypted_columns(partners))
    return target.read().select(
        "partner_no", "kind", "src", "mandt", *hex_cols, "damaged"
    )
