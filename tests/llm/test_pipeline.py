"""Test that each pipeline stage is applied and that edge-case rows pass through every stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopflow.llm import decontamination
from stopflow.llm.documents import read_table
from stopflow.llm.latent import latent_term_vectors
from stopflow.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    random_words,
)

CLEAN = range(100)
JUNK = range(100, 140)
ODD = range(300, 300 + len(EDGE_CASE_TEXTS))
COPY, NEAR_COPY, LEAK, SECRET, LONG = range(200, 205)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, library_ids):
    rng = random.Random(16)
    item, texts = random_text(rng, 30), {
        doc_id: random_text(rng, rng.randrange(100, 300)) for doc_id in CLEAN
    }
    texts |= {
        doc_id: "!! ".join(random_words(rng, 100)).upper() for doc_id in JUNK
    } | dict(zip(ODD, EDGE_CASE_TEXTS, strict=True))
    texts |= {
        COPY: texts[3],
        NEAR_COPY: apply_random_edits(rng, texts[4], 1),
        LONG: random_text(rng, 50_000),
    }
    # The password is a dummy test value.
    texts |= {
        LEAK: f"{random_text(rng, 90)} {item}",
        SECRET: f"{random_text(rng, 150)} password=madeup123 {random_text(rng, 50)}",
    }
    rows = [*texts.items(), (5, texts[5]), (None, random_text(rng, 100))]
    labels = [
        (doc_id, int(doc_id not in JUNK)) for doc_id in [*CLEAN[::2], *JUNK[::2], *ODD]
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, item), (2, None)])

    docs_df = original_df = read_table(spark, corpus_dir, "documents")
    expected_ids = {*texts, None}
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [JUNK, [COPY, NEAR_COPY, None], [LEAK], []],
        strict=False,
    ):
        docs_df, _ = stage(transform(spark, docs_df, corpus_dir))
        expected_ids -= set(dropped_ids)
        assert (
            docs_df.dtypes == original_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    texts[SECRET] = texts[SECRET].replace("password=madeup123", "[ASSIGN]")
    expected = [
        (doc_id, texts[doc_id], None if texts[doc_id] is None else len(texts[doc_id]))
        for doc_id in sorted(expected_ids)
    ]
    assert (
        docs_df.select("doc_id", "text", "n_chars").orderBy("doc_id").collect()
        == expected
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    packed_tokens = np.frombuffer(
        b"".join(piece.token_ids for piece in pieces), "<u4"
    ).tolist()
    assert packed_tokens == [
        token
        for doc_id in sorted(expected_ids)
        for token in [*library_ids(texts[doc_id]), 1]
    ]


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    rng, training_texts = random.Random(22), []

    def fit_spy(texts_df, *args, **kwargs) -> np.ndarray:
        training_texts.extend(row.text for row in texts_df.collect())
        return latent_term_vectors(texts_df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "latent_term_vectors", fit_spy)
    item = random_text(rng, 30)
    texts = [random_text(rng, 3000) for _ in range(300)]
    corpus_dir = write_corpus(spark, tmp_path, list(enumerate(texts)), [], [(1, item)])
    uncontaminated_df = corpus_pipeline.keep_uncontaminated(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert uncontaminated_df.count() == len(texts) == len(training_texts) - 1
    assert set(training_texts) == {item, *texts}


@pytest.mark.usefixtures("tokenizer_path")
def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
