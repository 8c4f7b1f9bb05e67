"""Test the attention classifier's gradients, attention weights and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopflow.llm import quality
from stopflow.llm.arrays import Ragged
from stopflow.llm.attention import AttentionModel, ForwardPass, Weights
from stopflow.llm.documents import read_table
from stopflow.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_passage_features,
    with_quality_scores,
)
from stopflow.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    random_words,
)


def random_spam(rng: random.Random) -> str:
    return " ".join(f"{word.upper()}$$" for word in random_words(rng, 64))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which each odd-numbered document has one spam passage at a random position."""
    rng = random.Random(4)
    parts = [
        (random_text(rng, rng.randrange(400)), random_text(rng, rng.randrange(400)))
        for _ in range(500)
    ]
    return [
        (doc_id, f"{head} {random_spam(rng) if doc_id % 2 else ''} {tail}")
        for doc_id, (head, tail) in enumerate(parts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(350)] + [
        (0, 1),
        (None, 1),
        (400, None),
        (401, 7),
        (9999, 0),
    ]
    return fit_quality_model(
        create_documents_df(spark, corpus),
        create_labels_df(spark, labels),
        max_documents=300,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *[rng.normal(0, 0.5, weight.shape) for weight in Weights.initial(5, rng)]
    )
    bags = Ragged.of_lengths(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = ForwardPass(
            weights._replace(**{name: getattr(weights, name) + delta}), bags
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in ForwardPass(weights, bags).gradient(labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_detects_single_spam_passage_in_held_out_documents(spark, corpus, model):
    scored_rows = with_quality_scores(
        create_documents_df(spark, corpus[350:]), model
    ).collect()
    assert (
        np.mean([(row.quality_score < 0.5) == row.doc_id % 2 for row in scored_rows])
        >= 0.97
    )


def test_attention_peaks_on_trailing_spam_passage(model):
    rng = random.Random(5)
    passages = extract_passage_features(
        Ragged.from_bytes(pa.array([f"{random_text(rng, 64 * 11)} {random_spam(rng)}"]))
    )
    assert model.forward(passages).attention.argmax() == 11


def test_scores_depend_only_on_text_for_edge_case_long_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(6), 300_000), "x" * 500_000]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *[(None, text) for text in texts]]
    )
    scored_df = with_quality_scores(docs_df, model)
    scores = {(row.text or "", row.quality_score) for row in scored_df.collect()}
    assert scored_df.columns == docs_df.columns and scored_df.count() == 2 * len(texts)
    assert len(scores) == len(texts) - 1 and all(0 <= score <= 1 for _, score in scores)


def test_drops_nothing_when_labels_or_documents_are_empty(spark):
    docs_df = create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    untrained_model = fit_quality_model(docs_df, create_labels_df(spark, []))
    assert drop_low_quality(docs_df, untrained_model).collect() == docs_df.collect()
    empty_df = create_documents_df(spark, [])
    assert (
        drop_low_quality(
            empty_df, fit_quality_model(empty_df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_fit_uses_all_labels_and_passages_in_large_dataset(spark):
    rng = random.Random(7)
    texts = [random_text(rng, rng.randrange(8)) for _ in range(10_500)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    labels_df = docs_df.select("doc_id", F.lit(1).alias("quality"))
    baseline_model = fit_quality_model(docs_df, labels_df, steps=1)
    features = extract_passage_features(Ragged.from_bytes(pa.array(texts))).values
    assert baseline_model.mean == pytest.approx(
        features.mean(axis=0, dtype=np.float64), abs=1e-9
    )

    last_doc_id = labels_df.agg(F.max_by("doc_id", F.xxhash64("doc_id"))).first()[0]
    flipped_label_model = fit_quality_model(
        docs_df,
        labels_df.withColumn("quality", (F.col("doc_id") != last_doc_id).cast("int")),
        steps=1,
    )
    assert not np.array_equal(
        baseline_model.weights.output, flipped_label_model.weights.output
    )


def test_training_uses_every_bag_regardless_of_step_count(monkeypatch):
    seen_labels = []
    original_gradient = ForwardPass.gradient

    def gradient_spy(forward: ForwardPass, labels: np.ndarray) -> Weights:
        seen_labels.extend(labels)
        return original_gradient(forward, labels)

    monkeypatch.setattr(ForwardPass, "gradient", gradient_spy)
    bags = Ragged.of_lengths(np.ones((1000, 3)), np.ones(1000, int))
    labels = np.linspace(0, 1, 1000)
    AttentionModel.untrained(np.zeros(3), np.ones(3)).trained(
        bags, labels, steps=1, number=0, passes=1
    )
    assert sorted(seen_labels) == labels.tolist()


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, corpus, monkeypatch, configure
):
    monkeypatch.setattr(quality, "SHARD_BYTES", 300_000)
    labels_df = create_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(350)]
    )
    baseline_model = fit_quality_model(create_documents_df(spark, corpus), labels_df)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    single_partition_model = fit_quality_model(
        create_documents_df(spark, corpus[::-1], partitions=1), labels_df
    )
    assert np.array_equal(
        baseline_model.weights.flat(), single_partition_model.weights.flat()
    )
    scored_rows = with_quality_scores(
        create_documents_df(spark, corpus[350:]), baseline_model
    ).collect()
    assert (
        np.mean([(row.quality_score < 0.5) == row.doc_id % 2 for row in scored_rows])
        >= 0.97
    )


def test_query_predicts_held_out_labels(spark, corpus_folder):
    scored_df = quality_scores(spark, corpus_folder)
    assert scored_df.count() == read_table(spark, corpus_folder, "documents").count()
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, corpus_folder, "labels"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.97
    )
