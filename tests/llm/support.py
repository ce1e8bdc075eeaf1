"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_extract_dir, make_dataframe

SYLLABLES = "ba ke li mo nu ra se ti vo wa é ü ñ".split()

# Column names that the operators use themselves, for testing name collisions.
CLASHING_NAMES = (
    """anonymous bucket candidates component_id copy findings fingerprint group id ids
    key label length n_copies offset owner part place rate row row_id score secrets sequence_id
    shard spans start term terms text_hash toxic word""".split()
)


def prose(seed: int, words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    texts = [
        None,
        "",
        " \t\n",
        "ONE",
        "two\x00 𝒲ords",
        prose(-1, 30_000),
        "ab " * 20_000,
    ]
    duplicate_row = (first_id + 50, prose(-2, 60))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 51, prose(-3, 40)),
        (first_id + 51, prose(-4, 40)),
        (None, prose(-5, 50)),
        (None, None),
        (-first_id, "a negative id"),
    ]


def corpus(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns to expose name collisions."""
    docs = make_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def read_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        os.path.join(get_extract_dir(scale), f"{name}.parquet")
    ).to_pylist()


def read_sample_documents(scale: str = "sf0.001") -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_sample_table("documents", scale)
    ]
