"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct alongside its ``key`` to avoid column name collisions."""
    return docs_df.select(document_key().alias("key"), struct("*").alias("row"))


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total`` (at least one)."""
    return max(1, -(-(total or 0) // partition_size))


def hash_partition_id(num_partitions: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to an id below ``num_partitions``, deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_partitions))


def sample_doc_ids(ids_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct ``doc_id`` by hash, and mark them for broadcast.

    Rows are pre-filtered to a small multiple of ``max_rows`` to avoid every task sending a full
    sample.
    """
    id_hash = hash_partition_id(1 << 62, "doc_id")
    candidates_df = ids_df.filter(
        id_hash / (1 << 62) * ids_df.count() < 2 * max_rows + 100
    )
    return broadcast(candidates_df.orderBy(id_hash, "doc_id").limit(max_rows))


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Null labels and ids are ignored, and conflicting labels resolve to the maximum. The sampled ids
    are broadcast to avoid shuffling the text.
    """
    labelled_df = (
        labels_df.select("doc_id", col(label_column).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    return texts_df.join(sample_doc_ids(labelled_df, max_rows), "doc_id").select(
        "text", "label"
    )
