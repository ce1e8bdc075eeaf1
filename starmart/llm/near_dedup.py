"""Near-duplicate detection using SimHash and BK-trees.

Fingerprints are deduplicated before searching, then sharded so that any two within the Hamming
radius share a shard. Each shard is indexed by BK-trees of bounded size. A tree is replicated only
within its shard, from executor to executor: no other shard needs it, and all trees together would
be as large as the corpus's full set of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    when,
)
from xxhash import xxh64_intdigest

from starmart.llm.bk_tree import BKTree
from starmart.llm.corpus import (
    hash_partition_id,
    document_key,
    wrap_rows_with_key,
    num_partitions_for,
    text_or_empty,
)
from starmart.llm.hamming import (
    FINGERPRINT_BITS,
    split_large_groups,
    explode_lsh_entries,
    lsh_table_masks,
)
from starmart.operators.components import connected_components
from starmart.operators.joins import prepare_for_skew_join
from starmart.runtime import materialize, materialize_and_measure

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the group.

    Groups are connected components, where two documents are linked if their fingerprints differ in
    at most ``radius`` bits. ``tree_size`` bounds task memory and does not affect the result.

    Null and blank texts have fingerprint 0 and are grouped like any other. Every row is returned,
    including duplicates. A null id belongs to its group but is not used as the ``component_id``
    unless all ids in the group are null. Other columns are ignored; empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _cluster_fingerprints(fingerprints, radius, tree_size)
    representatives = members.drop("first").join(
        prepare_for_skew_join(_first_doc_per_group(members)), "group"
    )
    return fingerprints.join(
        prepare_for_skew_join(representatives), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        when(~col("first.anonymous"), col("first.id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the lowest id is kept, with nulls sorted last. Exact duplicates are dropped too.
    """
    members = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), radius, tree_size
    )
    keys_to_keep = _first_doc_per_group(members).select("first.*")
    # Partition by the key's fields rather than the struct so the window reuses the join's shuffle.
    key_window = Window.partitionBy(keys_to_keep.columns).orderBy(keys_to_keep.columns)
    return (
        wrap_rows_with_key(docs)
        .select("key.*", "row")
        .join(keys_to_keep, keys_to_keep.columns, "left_semi")
        .withColumn("copy", row_number().over(key_window))
        .filter(col("copy") == 1)
        .select("row.*")
    )


def shingle_simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A-Z is
    lowercased. A text shorter than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = shingle_simhash(text_or_empty(), shingle_words)
    return materialize(
        docs.select(
            "doc_id", document_key().alias("key"), fingerprint.alias("fingerprint")
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``group`` and lowest document key (``first``)."""
    distinct, count = materialize_and_measure(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        F.count("*"),
    )
    # Shards average a quarter of tree_size, so only near-duplicate clusters need multiple trees.
    num_shards = num_partitions_for(4 * count * len(lsh_table_masks(radius)), tree_size)
    trees = _build_shard_trees(
        distinct.select("fingerprint"), radius, num_shards, tree_size
    )
    components = connected_components(
        _find_similarity_edges(trees, radius), "one", "other"
    )
    return distinct.join(components, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
    )


def _first_doc_per_group(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.min("first").alias("first"))


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, num_shards: int, tree_size: int
) -> DataFrame:
    """Build BK-trees, returning one row per tree: ``shard``, ``part``, ``nodes`` and ``edges``."""

    def build_tree(entries: pa.Table) -> pa.Table:
        tree = BKTree.build(entries["fingerprint"].to_numpy().view(np.uint64))
        arrays = {name: [values.tobytes()] for name, values in tree._asdict().items()}
        return pa.table(
            {"shard": entries["shard"][:1], "part": entries["part"][:1], **arrays}
        )

    entries = explode_lsh_entries(fingerprints, radius).select(
        hash_partition_id(num_shards, "table", "block").alias("shard"), "fingerprint"
    )
    return materialize(
        split_large_groups(entries, ["shard"], tree_size)
        .drop("parts")
        .groupBy("shard", "part")
        .applyInArrow(build_tree, "shard long, part long, nodes binary, edges binary")
    )


def _find_similarity_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Probe each tree with its own fingerprints and those of earlier trees in the same shard."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
                nodes, edges, probes = (
                    np.frombuffer(value.as_py(), np.uint64) for value in row
                )
                yield _find_spanning_edges(
                    BKTree(nodes, edges.view(np.int64)), probes, radius
                )

    replicated_trees = trees.withColumn("part", explode(sequence(lit(0), "part")))
    probes = trees.select("shard", "part", col("nodes").alias("probes"))
    return replicated_trees.join(probes, ["shard", "part"]).mapInArrow(
        search_trees, "one long, other long"
    )


def _find_spanning_edges(
    tree: BKTree, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to its local component's minimum (union-find), not every neighbour."""
    fingerprints, inverse = np.unique(
        np.append(probes, tree.nodes).view(np.int64), return_inverse=True
    )
    root = np.arange(len(fingerprints))
    for probe_idx, node_idx in tree.search(probes, radius):
        src = inverse[probe_idx]
        dst = inverse[len(probes) + node_idx]
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"one": fingerprints[non_roots], "other": fingerprints[root[non_roots]]}
    )
