"""Identity resolution: cluster customer records that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sales.parties import ANONYMOUS_GROUP
from tillhouse.settings import SAMPLE_KEY
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize

IDENTIFIERS = ("tax_id", "email", "phone")


def build_identity_edges(customers: DataFrame, cipher: Cipher) -> DataFrame:
    """Link each record to the lowest partner_no per shared identifier, rather than building all pairwise edges.

    Encryption is deterministic, so records are matched on ciphertext. Only shared values are decrypted,
    once each, to check that they are valid and non-empty.
    """
    identified_customers = customers.filter(~F.col("ktokd").eqNullSafe(ANONYMOUS_GROUP))
    identifier_values = identified_customers.unpivot(
        ["src", "partner_no"], list(IDENTIFIERS), "identifier", "value"
    ).dropna()
    join_keys = ["value", "identifier", "src"]
    shared_values = (
        identifier_values.groupBy(*join_keys)
        .agg(F.min("partner_no").alias("other"), F.count("*").alias("records"))
        .filter(F.when(F.col("records") > 1, is_non_empty(cipher.decrypt("value"))))
    )
    return lookup(identifier_values, shared_values, join_keys, how="inner").select(
        "src", F.col("partner_no").alias("node"), "other"
    )


def customer_identity_clusters(
    spark: SparkSession, raw_dir: str, cipher_key: str = SAMPLE_KEY
) -> DataFrame:
    """Assign each customer record to a cluster of all records connected by tax id, email or phone."""
    customers = RawTables(spark, raw_dir).partners("CUSTOMER")
    components = materialize(
        connected_components(
            build_identity_edges(customers, Cipher(spark, cipher_key)), ["src"]
        )
    )
    cluster_sizes = components.groupBy(
        F.col("component").alias("cluster_id"), "src"
    ).agg((F.count("*") + 1).alias("cluster_size"))
    clustered = lookup(
        customers, components, {"node": "partner_no", "src": "src"}
    ).select(
        "src", "partner_no", F.coalesce("component", "partner_no").alias("cluster_id")
    )
    return lookup(clustered, cluster_sizes, ["cluster_id", "src"]).fillna(
        {"cluster_size": 1}
    )
