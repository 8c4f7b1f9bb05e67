"""Test strict PII matches against reference regexes, and the model on held-out text. All PII here is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopflow.llm.boosting import BoostedTrees
from stopflow.llm.documents import read_table
from stopflow.llm.personal import (
    fit_personal_data_model,
    redact_personal_data,
    with_personal_data,
)
from stopflow.llm.personal_examples import generate_annotated_examples
from stopflow.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    random_text,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "_",
    "1",
    "25",
    "256",
    "007",
    "4111",
    "1111",
    "😀",
    "\n",
]
FRAGMENTS += ["x@y.z", "1.2.", "4111111111111111", "+1 555"]


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in "0123456789"]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(generate_annotated_examples(spark))


def test_boosted_trees_learn_interaction_and_spark_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (3000, 4)).astype(float)
    probabilities = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.1)
    labels = (rng.random(3000) < probabilities).astype(float)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=15).calibrated(
        features[2000:], labels[2000:]
    )
    assert np.abs(trees.predict(features) - probabilities).mean() < 0.04
    features_df = spark.createDataFrame(
        [(row,) for row in features[:200].tolist()], "features array<double>"
    )
    spark_predictions = [
        row[0]
        for row in features_df.select(trees.probability(F.col("features"))).collect()
    ]
    assert spark_predictions == pytest.approx(trees.predict(features[:200]))


def test_strict_matches_are_always_reported(spark, model):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)],
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, "x@y.z"), (None, "x@y.z")]
    )
    scanned_df = with_personal_data(docs_df, model)
    assert_no_python_udfs(scanned_df)
    rows = scanned_df.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert sorted(span[:3] for span in row.personal_data if span.strict) == sorted(
            find_strict_spans(row.text or "")
        )


def test_model_redacts_loose_formats_and_preserves_non_pii_numbers(spark, model):
    expected_redactions = {
        "Ring the desk at (503) 555-0142 tomorrow": "Ring the desk at [PHONE] tomorrow",
        "her cell 5035550142 is new": "her cell [PHONE] is new",
        "send it to jane.doe [at] example [dot] org, please": "send it to [EMAIL], please",
        "amex 3782 822463 10005 expired": "amex [CARD] expired",
        "😀 4111111111111111 27.65.93.188": "😀 [CARD] [IP]",
        "holder of 219-09-9999.": "holder of [NATIONAL_ID].",
        "it came from 2001:db8:85a3::8a2e:7334 again": "it came from [IP] again",
    }
    non_pii_texts = [
        "It opened on 2024-03-17 at 12:30:45, with 1 250 000 riders.",
        "Your order 503-555-0142 has shipped; see ISBN 978-3-161-48410-0.",
        "npm add leftpad@latest and pi is 3.14159265",
        "It stood at 1712345678 seconds in 1998-2004.",
        random_text(random.Random(1), 200),
        None,
    ]
    cases = {**expected_redactions, **{text: text for text in non_pii_texts}}
    docs_df = create_documents_df(spark, list(enumerate(cases)))
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = with_personal_data(
        generate_annotated_examples(spark, 9000).offset(6000), model
    ).collect()
    expected_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    detected_spans = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.personal_data
    }
    model_spans = {
        (i, *span[:3])
        for i, row in enumerate(rows)
        for span in row.personal_data
        if not span.strict
    }
    assert len(detected_spans & expected_spans) >= 0.93 * len(expected_spans) and len(
        model_spans & expected_spans
    ) >= 0.95 * len(model_spans)


def test_long_runs_and_many_matches_do_not_hang_or_overflow_stack(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
        "é x@y.zz " * 5000,
    ]
    scanned_df = with_personal_data(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    strict_count = F.size(F.filter("personal_data", lambda span: span.strict))
    assert_same_rows(
        scanned_df.select("doc_id", strict_count), enumerate([0, 0, 0, 1, 5000])
    )


def test_empty_tables(spark, model):
    assert with_personal_data(create_documents_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_personal_data_model(generate_annotated_examples(spark, 0))


def test_query_counts_and_hashes_strict_spans(spark, corpus_folder):
    results = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_folder).collect()
    }
    for doc in read_table(spark, corpus_folder, "documents").collect():
        spans, row = find_strict_spans(doc.text or ""), results.pop(doc.doc_id)
        span_keys = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [row[f"n_{kind}"] for kind in STRICT_PII_RULES] == [
            sum(span[2] == kind for span in spans) for kind in STRICT_PII_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(span_keys).encode()).hexdigest()
        )
        assert [key for key in row.spans.split(",") if key in span_keys] == span_keys
    assert not results
