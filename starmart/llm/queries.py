"""Named queries that apply each corpus operator to a whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    map_from_arrays,
    sha2,
    size,
    when,
)

from starmart.llm import (
    licenses,
    mixing,
    near_dedup,
    packing,
    pii,
    search,
    secrets,
    toxicity,
)
from starmart.llm.hamming import to_hex
from starmart.llm.spans import span_summary_columns
from starmart.llm.suffix_dedup import remove_duplicate_substrings
from starmart.llm.tokens import tokenize_documents

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1

LOW_QUALITY = "low_quality"
# Relative token weights in the mixture. All other languages default to 1.
DOMAIN_WEIGHTS = {"en": 3.0, LOW_QUALITY: 0.1}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of ids held out from toxicity training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))


def fit_domain_model(docs: DataFrame, data_dir: str) -> mixing.DomainModel:
    """Train the domain model, labelling documents by language, or ``LOW_QUALITY`` at quality 0."""
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    quality = col("quality")
    domain = when(quality > 0, col("lang")).when(quality == 0, LOW_QUALITY)
    labelled = labels.join(docs.select("doc_id", "lang").distinct(), "doc_id")
    return mixing.train_domain_model(
        docs, labelled.select("doc_id", domain.alias("domain"))
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the TOKENIZER_DIR env var."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOD_TOKEN_ID, by_word=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at Hamming radius 3."""
    groups = near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    docs = read_table(spark, data_dir, "documents")

    def count_by_status(status: str) -> Column:
        return size(
            F.filter("secrets", lambda secret: secret["status"] == status)
        ).cast("long")

    return secrets.scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *span_summary_columns(col("secrets"), secrets.BASE_KINDS),
        count_by_status("live").alias("n_live"),
        count_by_status("example").alias("n_examples"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with supporting evidence."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vectors by inner product for every 100th id, quantizing to 1/1024 steps."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    top_k = search.search_top_k(vectors, vectors.filter(col("id") % 100 == 0), k=10)
    return top_k.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document when only each 100-byte substring's first occurrence is kept."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate for a corpus-sized mixture."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_domain_model(docs, data_dir)
    posteriors_by_domain = map_from_arrays(lit(list(model.domains)), "posteriors")
    plan = mixing.plan_mixture(docs, model, DOMAIN_WEIGHTS)
    return plan.withColumn("posteriors", posteriors_by_domain).drop("key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    docs = read_table(spark, data_dir, "documents")
    pii_spans = pii.find_personal_data(docs, pii.train_pii_tagger(docs))
    return pii_spans.select(
        "doc_id", *span_summary_columns(col("spans"), pii.PII_KINDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third's labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )
