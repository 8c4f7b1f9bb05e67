"""Test randomised SVD against exact SVD, and retrieval against all-pairs comparison. Benchmark data is synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopflow.llm import decontamination
from stopflow.llm.arrays import Ragged
from stopflow.llm.decontamination import (
    RetrievalConfig,
    common_subsequence_weight,
    drop_contaminated,
    find_contamination,
)
from stopflow.llm.documents import read_table
from stopflow.llm.latent import (
    NUM_TERMS,
    Passages,
    latent_term_vectors,
    compute_term_statistics,
    hash_words,
)
from stopflow.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support.compare import assert_same_rows


def create_benchmark_df(spark, rows, schema="item_id long, text string"):
    return spark.createDataFrame(rows, schema).withColumns(
        {"words": F.lit("extra"), "doc_id": F.lit(-1)}
    )


def to_indexed_texts(items: list[list[str]]) -> list[tuple]:
    return [(i, " ".join(item)) for i, item in enumerate(items)]


def pairs(matches_df) -> set:
    return {(row.doc_id, row.item_id) for row in matches_df.collect()}


def test_randomised_svd_approximates_exact_svd(spark):
    rng = random.Random(12)
    topics = [random_words(rng, 25) for _ in range(12)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randrange(90)))
        for _ in range(150)
    ]
    texts_df = create_documents_df(spark, list(enumerate(texts))).select(
        "text", F.lit(1.0).alias("weight")
    )
    idf, word_count = compute_term_statistics(texts_df)
    assert word_count == sum(len(text.split()) for text in texts)

    passages = Passages.of(hash_words(Ragged.from_bytes(pa.array(texts))))
    counts = [np.bincount(terms, minlength=NUM_TERMS + 1) for terms in passages.terms()]
    norms = np.linalg.norm(counts * idf, axis=1, keepdims=True)
    tfidf = counts * idf / norms
    exact_energy = np.linalg.eigvalsh(tfidf @ tfidf.T)[-12:].sum()
    assert (
        (passages.sums(latent_term_vectors(texts_df, idf, 12)) / norms) ** 2
    ).sum() == pytest.approx(exact_energy, rel=0.01)


def test_latent_fit_uses_every_document_in_large_corpus(spark, monkeypatch):
    rng, fitted_vectors = random.Random(20), []

    def fit_spy(*args, **kwargs) -> np.ndarray:
        fitted_vectors.append(latent_term_vectors(*args, **kwargs))
        return fitted_vectors[-1]

    monkeypatch.setattr(decontamination, "latent_term_vectors", fit_spy)
    common_words = random_words(rng, 50)
    unique_words = [f"own{i}" for i in range(400)]
    texts = [
        " ".join([*rng.choices(common_words, k=3000), word]) for word in unique_words
    ]
    find_contamination(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, [(1, random_text(rng, 30))]),
    )
    assert (
        Passages.of(hash_words(Ragged.from_bytes(pa.array(unique_words))))
        .sums(*fitted_vectors)
        .any(axis=1)
        .all()
    )


def test_latent_fit_peak_memory_is_bounded(spark):
    rng = random.Random(21)
    texts_df = create_documents_df(
        spark, [(i, random_text(rng, 80)) for i in range(200)]
    ).select("text", F.lit(1.0).alias("weight"))
    idf, _ = compute_term_statistics(texts_df)
    tracemalloc.start()
    try:
        vectors = latent_term_vectors(texts_df, idf, 128)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * vectors.nbytes


def test_common_subsequence_prefers_weight_over_length():
    item = np.array([1, 2, 3, 4])
    weights = np.array([1.0, 1.0, 1.0, 5.0])
    assert common_subsequence_weight(item, weights, np.array([4, 9, 1, 2, 3])) == 5
    assert (
        common_subsequence_weight(item, weights, np.array([1, 1, 9, 3, 2, 4, 4])) == 7
    )
    assert common_subsequence_weight(item, weights, np.array([])) == 0


def test_retrieval_of_copies_and_paraphrases_approximates_all_pairs(spark):
    rng = random.Random(13)
    items = [random_text(rng, rng.choice([12, 20, 40, 70, 300])) for _ in range(30)]
    leaks = [*items, *[item.upper().replace(" ", " - ") for item in items]]
    leaks += [apply_random_edits(rng, item, len(item.split()) // 7) for item in items]
    texts = [
        f"{random_text(rng, rng.randrange(60))} {leak} {random_text(rng, rng.randrange(60))}"
        for leak in leaks
    ]
    texts += [random_text(rng, 100) for _ in range(60)] + [
        " ".join(items[1].split()[::-1])
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    benchmark_df = create_benchmark_df(spark, list(enumerate(items)))

    matches = pairs(
        find_contamination(docs_df, benchmark_df, RetrievalConfig(block_words=1000))
    )
    exhaustive_matches = pairs(
        find_contamination(docs_df, benchmark_df, RetrievalConfig(min_cosine=-2))
    )
    assert (
        {(i, i) for i in range(30)}
        <= matches
        <= exhaustive_matches
        <= {(i, i % 30) for i in range(90)}
    )
    assert (
        len(matches) >= 0.95 * len(exhaustive_matches)
        and len(matches & {(60 + i, i) for i in range(30)}) >= 29
    )


def test_loose_paraphrase_requires_answer_and_excerpt_requires_min_length(spark):
    rng = random.Random(14)
    question = [f"term{i}" for i in range(30)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    texts = [
        f"{paraphrase}? It is forty two.",
        f"{paraphrase}? Nobody knows.",
        " ".join(question[:13]),
        " ".join(question[:12]),
    ]
    texts += [random_text(rng, 80) for _ in range(200)]
    benchmark_df = create_benchmark_df(
        spark,
        [(1, " ".join(question), "Forty-two")],
        "item_id long, text string, answer string",
    )
    matches_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert_same_rows(
        matches_df.select("doc_id", "answer_found"), [(0, True), (2, False)]
    )


def test_finds_embedded_short_items_with_large_benchmark(spark):
    rng = random.Random(18)
    items = [
        random_words(rng, [8, 9, 10, 11, 12, 15, 18, 24][i % 8]) for i in range(4000)
    ]
    paraphrases = [
        [*item[: len(item) // 2], "other", *item[len(item) // 2 + 1 :]]
        for item in items[200:400]
    ]
    leaks = [" ".join(leak) for leak in [*items[:200], *paraphrases]]
    texts = [
        f"{random_text(rng, rng.randrange(60))} {leak} {random_text(rng, rng.choice([0, 40, 40]))}"
        for leak in leaks
    ]
    texts += [random_text(rng, 100) for _ in range(400)]
    matches_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, to_indexed_texts(items)),
    )
    true_positives_df = matches_df.filter("doc_id = item_id")
    assert pairs(true_positives_df) == {(i, i) for i in range(400)}
    assert_same_rows(
        true_positives_df.filter("doc_id < 200"),
        [(i, i, 1.0, True) for i in range(200)],
    )
    # A few items have only one or two rare words among stop words, so unrelated text can match by chance.
    assert matches_df.filter("doc_id != item_id").count() <= 4


def test_finds_all_embedded_excerpts_with_large_benchmark(spark):
    rng = random.Random(19)
    items = [random_words(rng, 65 if i < 200 else 30) for i in range(3000)]
    starts = [0, 52, *[rng.randint(0, 52) for _ in range(198)]]
    leaks = [" ".join(items[i][start : start + 13]) for i, start in enumerate(starts)]
    texts = [
        f"{random_text(rng, i % 50)} {leak} {random_text(rng, i % 3 * 20)}"
        for i, leak in enumerate(leaks)
    ]
    # A 12-word excerpt is too short to match, even if the item continues in the next document.
    texts += [
        " ".join(item[start : start + 12]) for item in items[:50] for start in (16, 28)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, to_indexed_texts(items)),
    )
    assert pairs(matches_df) == {(i, i) for i in range(200)}


def test_matching_handles_typography_case_and_unspaced_scripts(spark):
    rng = random.Random(17)

    def random_chars(first: str, last: str, count: int) -> str:
        return "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(count))

    latin = random_text(rng, 30)
    cyrillic = " ".join(random_chars("а", "я", 6) for _ in range(30))
    chinese = random_chars("一", "龥", 40)
    leaks = [
        latin.replace(" ", "\u00a0"),
        cyrillic.upper(),
        f"{random_chars('一', '龥', 70)}{chinese}。{random_chars('一', '龥', 9)}",
    ]
    leaks += [" ".join(f"“{word}”" for word in latin.split())]
    clean_texts = [
        *[random_text(rng, 80) for _ in range(50)],
        *[random_chars("一", "龥", 200) for _ in range(20)],
    ]
    docs_df = create_documents_df(spark, list(enumerate([*leaks, *clean_texts])))
    # Deliberately append an invalid UTF-8 byte to every text to simulate corruption.
    docs_df = docs_df.withColumn(
        "text", F.concat("text", F.unhex(F.lit("FF")).cast("string"))
    )
    matches_df = find_contamination(
        docs_df, create_benchmark_df(spark, list(enumerate([latin, cyrillic, chinese])))
    )
    assert_same_rows(
        matches_df, [(doc_id, doc_id % 3, 1.0, True) for doc_id in range(len(leaks))]
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(15)
    item = random_text(rng, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{random_text(rng, 200_000)} {item}"),
        (21, item),
        (21, item),
        (None, item),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (2, item), (3, None), (4, ""), (5, "x"), (None, item)],
    )
    assert_same_rows(
        find_contamination(docs_df, benchmark_df),
        [(doc_id, item, 1.0, True) for doc_id in (20, 21) for item in (1, 2)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id < 20")
    )
    assert find_contamination(docs_df, create_benchmark_df(spark, [])).collect() == []
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_query_flags_only_contaminated_documents(spark, corpus_folder):
    def extract_ngrams(text: str | None) -> set:
        words = (text or "").split()
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    items = [
        row.text for row in read_table(spark, corpus_folder, "benchmark").collect()
    ]
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    flags = {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, corpus_folder).collect()
    }
    for doc in read_table(spark, corpus_folder, "documents").collect():
        assert (
            any(item in (doc.text or "") for item in items)
            <= flags[doc.doc_id]
            <= bool(extract_ngrams(doc.text) & benchmark_ngrams)
        )
