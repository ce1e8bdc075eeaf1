"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` table. Every stage processes texts without truncation and returns empty output for empty
input. All stages except the last preserve their input columns, including extra ones of any name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starmart.errors import StarmartError
from starmart.llm import mixing, near_dedup, packing, pii, queries, toxicity
from starmart.runtime import build_session, cleanup_scratch, materialize
from starmart.storage.store import TableStore

SEQUENCES = "sequences"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated text.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept. Documents scoring exactly the threshold are dropped.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are deduplicated to one. Null, empty and blank texts are
    treated as duplicates of one another.
    """
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute the character count of modified texts.

    All rows are kept, including duplicates. Rows with no PII or no text are unchanged.
    """
    return pii.redact_personal_data(
        docs, pii.train_pii_tagger(docs), length_column="n_chars"
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the domain weights at the same total token count.

    Domains are inferred from the text, so language and source may be null. Null and empty texts are
    sampled at the average document's rate, and duplicate rows get the same sampling outcome.
    """
    plan = mixing.plan_mixture(
        docs, queries.fit_domain_model(docs, sf_dir), queries.DOMAIN_WEIGHTS
    )
    return mixing.sample_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields
    only the EOS token.
    """
    chunks = (
        queries.build_training_pieces(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def export_training_sequences(source: str, target: TableStore) -> DataFrame:
    """Write each stage's documents to a table named after it, and the token ids to ``sequences``.

    Each table is committed on completion, so an interrupted export resumes after the last commit.
    Raises ``StarmartError`` if the target holds an export from a different ``source``.
    """
    if (recorded_source := target.mark("source", source)) != source:
        raise StarmartError(
            f"{target.root.location} holds an export of {recorded_source}"
        )
    docs = queries.read_table(target.spark, source, "documents")
    for name, stage in [*STAGES[:-1], (SEQUENCES, _build_token_sequences)]:
        if name not in target:
            staged = target.stage(name, stage(target.spark, docs, source))
            target.commit(staged, marks={"source": source})
        docs = target.read(name)
    return docs


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    packed = packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(packed)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus for training."
    )
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run to resume"
    )
    args = parser.parse_args()
    with build_session() as spark:
        target = TableStore(spark, args.output)
        try:
            export_training_sequences(args.source.rstrip("/"), target)
        finally:
            cleanup_scratch(spark)
        print(*target.locations(SEQUENCES))


if __name__ == "__main__":
    main()
