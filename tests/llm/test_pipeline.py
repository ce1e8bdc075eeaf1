"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from starmart.errors import StarmartError
from starmart.llm import mixing, toxicity
from starmart.runtime import materialize
from tests.llm.support import corpus, make_edge_case_rows, prose
from tests.support import InjectedFailure, inject_failure, make_dataframe, rows

TOXIC_DOC_IDS = range(0, 200, 10)


def write_tables(spark, folder, documents, labels) -> str:
    doc_id = col("doc_id")
    metadata_columns = {
        "lang": when(doc_id < 150, "en").when(doc_id < 200, "xx"),
        "source": when(doc_id % 2 == 0, "web"),
        "n_chars": F.length("text").cast("long"),
    }
    corpus(spark, documents).withColumns(metadata_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = make_dataframe(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    # The insult and the email address are synthetic test data.
    texts = [prose(n, 600) + " dimwit" * 12 * (n in TOXIC_DOC_IDS) for n in range(200)]
    texts[150:] = [
        text.translate(str.maketrans("aeiou", "gjpqx")) for text in texts[150:]
    ]
    texts += [
        texts[1],
        texts[2] + " ba",
        f"{prose(202, 99)} ada@post.example",
        "d1mw1t " * 9,
    ]
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(200)] + [
        (9000, None, None),
        (None, 0, 1),
    ]
    documents = [*enumerate(texts), *make_edge_case_rows()]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), documents, labels)


@pytest.fixture(scope="module")
def outputs(spark, folder) -> dict[str, list]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()
    return outputs


def ids(records) -> Counter:
    return Counter(row.doc_id for row in records)


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(
        [*TOXIC_DOC_IDS, 203]
    )


def test_near_dedup_stage_drops_only_later_duplicates(outputs):
    dropped_ids = ids(outputs["toxicity"]) - ids(outputs["near_dedup"])
    assert dropped_ids == Counter([200, 201, 9001, 9002, 9050, None])


def test_pii_stage_redacts_only_pii(outputs):
    assert ids(outputs["pii"]) == ids(outputs["near_dedup"])
    (redacted_row,) = set(outputs["pii"]) - set(outputs["near_dedup"])
    assert redacted_row.text == f"{prose(202, 99)} [EMAIL]"
    assert redacted_row.n_chars == len(redacted_row.text)


def test_mixing_stage_upsamples_minority_language(outputs):
    def count_minority_rows(stage: str) -> int:
        return sum(row.lang == "xx" for row in outputs[stage])

    assert set(outputs["mixing"]) < set(outputs["pii"])
    assert count_minority_rows("mixing") > 1.2 * count_minority_rows("pii")


def test_packing_stage_packs_every_sampled_row(outputs):
    pieces = outputs["packing"]
    assert ids(row for row in pieces if row.piece == 0) == ids(outputs["mixing"])
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(row.offset + row.length for row in pieces) <= 4096


def test_export_resumes_after_failure_and_stores_all_token_ids(folder, outputs, store):
    with inject_failure(mixing, "train_domain_model"), pytest.raises(InjectedFailure):
        corpus_pipeline.export_training_sequences(folder, store)
    with inject_failure(toxicity, "train_toxicity_model"):
        sequences = corpus_pipeline.export_training_sequences(folder, store).collect()

    assert Counter(rows(store.read("mixing"))) == Counter(map(tuple, outputs["mixing"]))
    checksums = Counter(
        zlib.crc32(row.ids[4 * (end - length) : 4 * end])
        for row in sequences
        for length, end in zip(row.lengths, accumulate(row.lengths))
    )
    assert checksums == Counter(piece.ids_crc32 for piece in outputs["packing"])
    with pytest.raises(StarmartError):
        corpus_pipeline.export_training_sequences(f"{folder}/other", store)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
