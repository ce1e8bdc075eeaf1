"""Deduplicate substrings with a distributed suffix merge sort, keeping each first occurrence.

The texts are shuffled once, into shards of a few megabytes, and each step reuses that shuffle:

1. Count the seeds in each shard (see ``suffixes``). A suffix whose seed is unique in the corpus
   cannot be a duplicate, so it is not sorted.
2. Sort each shard's remaining suffixes and resolve local duplicates. Send the rest to buckets as
   front-coded sorted runs, partitioned by seed so that equal windows are co-located.
3. Merge each bucket's runs with a loser tree, which also yields the longest common prefix (LCP)
   lengths, and emit the duplicate byte ranges for each shard.
4. Remove those byte ranges from each shard.

Hashes are used only to select and partition suffixes. Every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm import suffixes
from starmart.llm.arrays import flatten_bytes, run_start_mask
from starmart.llm.corpus import hash_partition_id, num_partitions_for, text_or_empty
from starmart.llm.suffixes import ShardText
from starmart.runtime import shuffle_partitions

MAX_WINDOW_BYTES = 4096
SHARDS_PER_BUCKET = 2
SORT_BATCH_BYTES = 8 << 20

_RUNS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "anchors": pa.binary(),
        "shared": pa.binary(),
        "body": pa.binary(),
        "shard": pa.int64(),
        "starts": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
    }
)
_RANGES_SCHEMA = "shard long, starts array<long>, ends array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 4 << 20,
    hot_seed_threshold: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also starts earlier in the corpus.

    Occurrences are ordered by document id and then by offset. Substrings are compared as UTF-8
    bytes of the input, may overlap and never cross documents. Returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges and the ``kept`` bytes, which may split a multi-byte character.

    A seed that occurs more than ``hot_seed_threshold`` times would skew its bucket, so each of its
    windows gets its own suffix and is bucketed by a hash of the whole window. Neither this
    threshold nor ``shard_bytes`` affects the results.

    Null text is treated as empty. Every input row is returned as its own document. Null ids sort
    last, and rows with the same id are ordered deterministically, so one copy of a duplicate row
    keeps its bytes. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}.")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    num_partitions = shuffle_partitions(docs)
    num_shards = num_partitions_for(
        texts.agg(F.sum(length("text") + 1)).first()[0], shard_bytes
    )
    tasks = _DedupTasks(
        min_bytes, num_partitions_for(num_shards, SHARDS_PER_BUCKET), hot_seed_threshold
    )

    def group_by(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, key).groupBy(key)

    sharded = group_by(
        "shard",
        texts.withColumn("shard", hash_partition_id(num_shards, "doc_id", "text")),
    )
    # Wrap the methods in lambdas: Spark inspects the parameter count and would include ``self``.
    seed_counts = sharded.applyInArrow(
        lambda shard: tasks.count_seeds(shard),
        "bucket long, seeds array<long>, counts array<int>, sender long",
    )
    repeated_seeds = group_by("bucket", seed_counts).applyInArrow(
        lambda bucket: tasks.find_repeated_seeds(bucket),
        "shard long, seeds array<long>, hot array<boolean>",
    )
    runs = sharded.cogroup(group_by("shard", repeated_seeds)).applyInArrow(
        lambda shard, shard_seeds: tasks.sort_runs(shard, shard_seeds),
        from_arrow_schema(_RUNS_SCHEMA),
    )
    ranges = group_by("bucket", runs).applyInArrow(
        lambda bucket: tasks.merge(bucket), _RANGES_SCHEMA
    )
    return sharded.cogroup(group_by("shard", ranges)).applyInArrow(
        _remove_byte_ranges, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DedupTasks:
    """The deduplication steps that executors run on each shard or bucket."""

    window: int
    buckets: int
    hot_seed: int

    def count_seeds(self, docs: pa.Table) -> pa.Table:
        text = self._text(docs)
        seeds, counts = np.unique(self._seeds(text, text.anchors()), return_counts=True)
        bucketed = _group_by_destination(
            "bucket", seeds % self.buckets, seeds=seeds, counts=counts.astype(np.int32)
        )
        return bucketed.append_column(
            "sender", pa.array(np.full(bucketed.num_rows, text.shard))
        )

    def find_repeated_seeds(self, seed_counts: pa.Table) -> pa.Table:
        seeds = _flatten_to_numpy(seed_counts["seeds"])
        _, seed_indices = np.unique(seeds, return_inverse=True)
        totals = np.bincount(seed_indices, _flatten_to_numpy(seed_counts["counts"]))[
            seed_indices
        ]
        row_indices = (
            seed_counts["seeds"].combine_chunks().value_parent_indices().to_numpy()
        )
        source_shards = seed_counts["sender"].to_numpy()[row_indices]
        is_repeated = totals > 1
        return _group_by_destination(
            "shard",
            source_shards[is_repeated],
            seeds=seeds[is_repeated],
            hot=totals[is_repeated] > self.hot_seed,
        )

    def sort_runs(self, docs: pa.Table, repeated_seeds: pa.Table) -> pa.Table:
        tables = [_RUNS_SCHEMA.empty_table()]
        if repeated_seeds.num_rows:
            text = self._text(docs)
            seeds = _flatten_to_numpy(repeated_seeds["seeds"])
            hot_seeds = seeds[_flatten_to_numpy(repeated_seeds["hot"])]
            anchors = text.anchors()
            anchors = anchors[np.isin(self._seeds(text, anchors), seeds)]
            for block in self._blocks(anchors):
                tables += self._sort_block(text, block, hot_seeds)
        return pa.concat_tables(tables, promote_options="default")

    def _sort_block(
        self, text: ShardText, anchors: np.ndarray, hot_seeds: np.ndarray
    ) -> Iterator[pa.Table]:
        local_suffixes = text.sorted_suffixes(anchors)
        lcp = suffixes.common_prefix_lengths(local_suffixes.after)
        is_duplicate = suffixes.duplicate_window_mask(
            local_suffixes.anchors, lcp, local_suffixes.before
        )
        # Pass local duplicate ranges through a bucket so that this step has a single output.
        ranges = _group_ranges_by_shard(
            *suffixes.covered_byte_ranges(local_suffixes.anchors, is_duplicate)
        )
        yield ranges.append_column(
            "bucket", pa.array(ranges["shard"].to_numpy() % self.buckets)
        )

        is_unresolved = (
            suffixes.anchor_window_mask(local_suffixes.anchors, self.window)
            & ~is_duplicate
        )
        seeds = self._seeds(text, local_suffixes.anchors)
        is_hot = np.isin(seeds, hot_seeds)
        route_by_seed = is_unresolved.any(axis=1) & ~is_hot
        yield pa.table(
            local_suffixes[route_by_seed].coded_runs(
                seeds[route_by_seed] % self.buckets
            )
        )

        row, distance = np.nonzero(is_unresolved[is_hot])
        hot_anchors = local_suffixes.anchors[is_hot][row]
        hot_anchors["position"], hot_anchors["near"], hot_anchors["far"] = (
            hot_anchors["position"] - distance,
            0,
            0,
        )
        for block in self._blocks(hot_anchors):
            hot_suffixes = text.sorted_suffixes(block)
            buckets = text.hashes(hot_suffixes.anchors, self.window) % self.buckets
            yield pa.table(hot_suffixes.coded_runs(buckets))

    def _blocks(self, anchors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            anchors, num_partitions_for(len(anchors) * self.window, SORT_BATCH_BYTES)
        )

    def merge(self, bucket: pa.Table) -> pa.Table:
        runs = bucket.select(["anchors", "shared", "body"]).drop_null().to_pydict()
        anchors, lcp, before = suffixes.merge_suffix_runs(runs, self.window)
        is_duplicate = suffixes.duplicate_window_mask(anchors, lcp, before)
        ranges = _group_ranges_by_shard(
            *suffixes.covered_byte_ranges(anchors, is_duplicate)
        )
        local_ranges = (
            bucket.select(ranges.column_names).drop_null().cast(ranges.schema)
        )
        return pa.concat_tables([ranges, local_ranges])

    def _text(self, docs: pa.Table) -> ShardText:
        docs = _sort_docs(docs)
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        data, bounds = flatten_bytes(docs["text"].combine_chunks())
        return ShardText(docs["shard"][0].as_py(), doc_ids, data, bounds, self.window)

    def _seeds(self, text: ShardText, anchors: np.ndarray) -> np.ndarray:
        return text.hashes(anchors, suffixes.seed_length(self.window))


def _remove_byte_ranges(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    docs = _sort_docs(docs)
    data, bounds = flatten_bytes(docs["text"].combine_chunks())
    starts = np.sort(_flatten_to_numpy(ranges["starts"]))
    ends = np.sort(_flatten_to_numpy(ranges["ends"]))
    doc_indices = np.searchsorted(bounds, starts, side="right") - 1
    is_range_start = run_start_mask(doc_indices) | (starts > np.roll(ends, 1))
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    doc_indices = doc_indices[is_range_start]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    range_offsets = np.searchsorted(starts, bounds)
    kept_bounds = bounds - np.append(0, np.cumsum(ends - starts))[range_offsets]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(range_offsets, removed_ranges),
            "kept": pa.array(
                map(bytes, np.split(kept_bytes, kept_bounds[1:-1])), pa.binary()
            ),
        }
    )


def _sort_docs(docs: pa.Table) -> pa.Table:
    """Sort a shard so that every step sees the same byte offsets, regardless of shuffle order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _group_ranges_by_shard(shards: np.ndarray, ranges: np.ndarray) -> pa.Table:
    return _group_by_destination(
        "shard", shards, starts=ranges[:, 0], ends=ranges[:, 1]
    )


def _group_by_destination(
    key_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination, collecting each column's values into a list."""
    order = np.argsort(destinations, kind="stable")
    starts = np.flatnonzero(run_start_mask(destinations[order]))
    bounds = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {key_col: destinations[order[starts]].astype(np.int64), **list_columns}
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
