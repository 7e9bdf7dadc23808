"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Documents with identical shingle sets are first merged into one node. Nodes whose signatures are within the
distance threshold share a bucket, and get an edge if their full shingle sets are similar enough. Only the
connected components are needed, so most pairs in a bucket are never generated:

1. Compare each node with one leader node from its buckets. This connects a cluster of any size in linear time.
2. Skip buckets that now fall within a single component. In the rest, compare the nodes outside the largest
   component with every node in the bucket, in tiles of bounded size, so that no connection is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    with_document_key,
    expand_struct,
)
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.tasks import make_arrow_udf, map_batches, map_groups, iter_slices
from tillhouse.llm.words import text_bytes
from tillhouse.operators.graphs import connected_components, find_roots
from tillhouse.operators.joins import lookup
from tillhouse.session import get_shuffle_partitions

# Approximate number of shingles on each side of a tile, including a fixed overhead per node.
TILE_SHINGLES = 300_000
NODE_OVERHEAD = 300


def mark_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add n_shingles, component_id (the connected component's minimum doc_id) and kept (doc_id == component_id).

    A null or empty text has no shingles and forms its own component. Each row is evaluated on its own text, so
    duplicate rows get identical results. A row with a null doc_id is kept only if its component has no non-null
    id, in which case component_id is null. Existing columns with these three names are overwritten.
    """
    texts = with_document_key(docs, "doc_id")
    with ShuffleCleanupSteps(docs.sparkSession) as steps:
        signatures = steps.write(_compute_signatures(texts, similarity))
        nodes = steps.write(
            signatures.groupBy("set_hash", "n_shingles")
            .agg(
                F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
                F.first("signature").alias("signature"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled = steps.write(
            nodes.drop("signature").join(
                _label_components(nodes, texts, similarity, steps), "node"
            )
        )
        earliest = labelled.groupBy("label").agg(F.min("first").alias("earliest"))
        component_ids = nodes.join(
            lookup(labelled, earliest, ["label"]).select("node", "earliest"),
            "node",
            "left",
        ).select(
            "set_hash", F.coalesce("earliest", "first")["doc_id"].alias("component_id")
        )
        doc_results = (
            signatures.select(*DOCUMENT_KEY, "n_shingles", "set_hash")
            .distinct()
            .join(component_ids, "set_hash")
        )
        doc_results = ShuffleCleanupSteps(docs.sparkSession).write(
            doc_results.drop("set_hash")
        )

    joined, result_col = join_document_results(docs, doc_results)
    doc_id = F.col("doc_id").cast("long")
    component_id = F.when(F.isnull(result_col), doc_id).otherwise(
        F.col(result_col)["component_id"].cast("long")
    )
    n_shingles = F.coalesce(F.col(result_col)["n_shingles"], F.lit(0))
    output_cols = {
        "n_shingles": n_shingles,
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }
    return joined.withColumns(output_cols).drop(result_col)


def _compute_signatures(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Replace each text with the size, hash and signature of its shingle set, dropping rows with no shingles."""

    def compute_batch_signatures(text_batch: pa.Array) -> dict:
        sets = similarity.shingle_sets(text_batch)
        return {
            "n_shingles": np.diff(sets.offsets),
            "set_hash": [xxh3_128_digest(shingles) for shingles in sets.split()],
            "signature": [
                signature.tobytes() for signature in similarity.signatures(sets)
            ],
        }

    signatures = expand_struct(
        texts,
        make_arrow_udf(
            compute_batch_signatures,
            "n_shingles long, set_hash binary, signature binary",
        )("text"),
    )
    return signatures.drop("text").filter(F.col("n_shingles") > 0)


def _label_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    steps: ShuffleCleanupSteps,
) -> DataFrame:
    """Assign a connected component `label` to each node that shares a bucket with another node."""
    buckets = steps.write(_find_shared_buckets(nodes, similarity, steps))
    # The node with the most bucket collisions is usually the original that the others were copied from.
    initial_labels = steps.write(
        buckets.groupBy("node")
        .agg(F.sum("size").alias("merit"))
        .withColumn("label", F.col("node"))
    )
    candidates = nodes.join(initial_labels, "node", "semi").select(
        "node", "n_shingles", "first.rank", "first.text_hash"
    )
    node_texts = texts.join(candidates.hint("shuffle_hash"), DOCUMENT_KEY).select(
        "node", "n_shingles", "text"
    )
    node_texts = steps.write(node_texts.distinct())

    votes = (
        _assign_bucket_leaders(buckets, initial_labels)
        .filter(F.col("node") != F.col("leader"))
        .groupBy("node", "leader")
        .count()
    )
    top_leaders = votes.groupBy("node").agg(
        F.max_by("leader", F.struct("count", "leader")).alias("leader")
    )
    followers = steps.write(top_leaders.withColumn("label", F.col("node")))
    leaders = (
        followers.select("leader")
        .distinct()
        .withColumns({"node": F.col("leader"), "label": F.col("leader")})
    )
    roots = find_roots(
        _links(followers, leaders, node_texts, similarity, steps).toDF(
            "node", "parent"
        ),
        [],
    )
    labels = steps.write(
        initial_labels.join(roots, "node", "left").select(
            "node", F.coalesce("root", "node").alias("label")
        )
    )

    labels_with_size = lookup(
        labels, labels.groupBy("label").agg(F.count("*").alias("merit")), ["label"]
    )
    unresolved = steps.write(
        _assign_bucket_leaders(buckets, labels_with_size).distinct()
    )
    unmatched = unresolved.filter(F.col("label") != F.col("leader"))
    components = connected_components(
        _links(unmatched, unresolved, node_texts, similarity, steps), []
    )
    relabelled = labels.join(
        components.withColumnRenamed("node", "label"), "label", "left"
    )
    return relabelled.select("node", F.coalesce("component", "label").alias("label"))


def _find_shared_buckets(
    nodes: DataFrame, similarity: MinHashConfig, steps: ShuffleCleanupSteps
) -> DataFrame:
    """Return (key, node, bucket size) for join keys shared by more than one node."""

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in iter_slices(batch["signature"]):
                signatures = (
                    text_bytes(batch["signature"][row_slice])[0]
                    .view(np.uint16)
                    .reshape(-1, similarity.symbols)
                )
                keys = similarity.join_keys(signatures).view(np.int64)
                yield {
                    "key": keys.ravel(),
                    "node": np.repeat(
                        batch["node"][row_slice].to_numpy(), keys.shape[1]
                    ),
                }

    # Repartition first: signatures are much smaller than the keys they expand to, so their files yield too few tasks.
    signatures = nodes.select("node", "signature").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    keys = map_batches(signatures, enumerate_keys, "key long, node long")
    shared_keys = steps.write(
        keys.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    return keys.join(shared_keys.hint("shuffle_hash"), "key")


def _assign_bucket_leaders(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (leader, node, label) for members of multi-label buckets. The leader is the label with highest `merit`."""
    members = buckets.join(labels, "node")
    mixed_buckets = (
        members.groupBy("key")
        .agg(
            F.max_by("label", F.struct("merit", "label")).alias("leader"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    return lookup(members, mixed_buckets, ["key"], how="inner").select(
        "leader", "node", "label"
    )


def _links(
    probes: DataFrame,
    candidates: DataFrame,
    node_texts: DataFrame,
    similarity: MinHashConfig,
    steps: ShuffleCleanupSteps,
) -> DataFrame:
    """Return enough verified edges to connect the labels of all similar probe-candidate pairs that share a leader."""
    both_sides = probes.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    is_probe = F.col("asks")
    load = (F.col("n_shingles") + NODE_OVERHEAD) / TILE_SHINGLES
    grids = steps.write(
        both_sides.join(node_texts.drop("text"), "node")
        .groupBy("leader")
        .agg(
            F.ceil(F.sum(F.when(is_probe, load))).alias("rows"),
            F.ceil(F.sum(F.when(~is_probe, load))).alias("columns"),
        )
        .filter(F.col("rows") * F.col("columns") > 1)
    )
    n_rows, n_columns = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    grid_row = F.pmod(F.xxhash64("node"), n_rows)
    grid_column = F.pmod(F.xxhash64("node"), n_columns)
    row_tiles = F.sequence(grid_row * n_columns, (grid_row + 1) * n_columns - 1)
    column_tiles = F.sequence(grid_column, n_rows * n_columns - 1, n_columns)
    tiles = F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles))
    tiled_nodes = lookup(both_sides, grids, ["leader"]).withColumn("tile", tiles)
    tiled_texts = tiled_nodes.join(node_texts, "node").select(
        "leader", "tile", "node", "label", "asks", "text"
    )
    return map_groups(
        tiled_texts,
        ["leader", "tile"],
        lambda tile: _build_spanning_forest(tile, similarity),
        "node long, other long",
    )


def _build_spanning_forest(tile: pa.Table, similarity: MinHashConfig) -> dict:
    """Build a spanning forest of one tile's similarity graph, skipping pairs that are already connected."""
    sets = similarity.shingle_sets(tile["text"].combine_chunks())
    signatures = similarity.signatures(sets)
    shingles = sets.split()
    nodes, labels, is_probe = (
        tile[name].to_numpy() for name in ("node", "label", "asks")
    )
    has_leader_label = labels == tile["leader"][0].as_py()
    components = labels.copy()
    edges = []
    # Try each node's nearest candidate first, so few pairs remain for the exhaustive pass.
    for candidate_slice in (slice(1), slice(None)):
        for row in np.flatnonzero(is_probe):
            # A pair of probe nodes appears in both orders, so only one order needs checking.
            candidates = np.flatnonzero(
                ~is_probe
                & (components != components[row])
                & (has_leader_label | (nodes < nodes[row]))
            )
            distances = (signatures[candidates] != signatures[row]).sum(axis=1)
            nearest = candidates[
                np.argsort(distances)[
                    : np.count_nonzero(distances <= similarity.max_distance)
                ]
            ]
            for other in nearest[candidate_slice]:
                if components[other] != components[row] and similarity.are_similar(
                    shingles[row], shingles[other]
                ):
                    components[components == components[row]] = components[other]
                    edges.append((row, other))
    return dict(zip(["node", "other"], labels[np.array(edges, int).reshape(-1, 2).T]))
