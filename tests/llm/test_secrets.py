"""Compare the indexed secret scan with a brute-force regex scan. All credentials here are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopflow.llm.documents import read_table
from stopflow.llm.queries import secret_spans
from stopflow.llm.secrets import FORMAT_RULES, RULES, Rule, redact_secrets, with_secrets
from stopflow.llm.trigrams import (
    MATCH_ALL,
    compute_candidate_bitmaps,
    build_trigram_postings,
    build_trigram_query,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    random_text,
)
from tests.support.compare import assert_same_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
FRAGMENTS = [
    "password",
    "PassWd",
    "secret",
    "TOKEN",
    "api_key",
    "apikey",
    "to\u212aen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
]
FRAGMENTS += [
    "abc",
    "12345",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    "😀",
    "\u0130",
    "é",
    "=x",
    "\ufeff",
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP+/==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "slack_token": "xoxb-made-up-for-a-test",
    "stripe_key": "sk_live_" + "Z" * 16,
    "google_key": "AIza" + "Z" * 35,
    "web_token": "eyJMADEUPXX.eyJMADEUPXX.MADEUPXX",
    "bearer_token": "Bearer " + "Z" * 32,
    "url_password": "://someone:madeup@",
}


def find_base_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), "assign")
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def find_all_spans(text: str) -> list[tuple]:
    format_spans = [
        (*match.span(), rule.kind)
        for rule in FORMAT_RULES
        for match in re.finditer(rule.pattern, text, re.A)
    ]
    return sorted(find_base_spans(text) + format_spans, key=lambda span: span[0])


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Bca", "ab", "c", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,5}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}
    assert {
        build_trigram_query(pattern)
        for pattern in ("abc|x", "(abc)?", r"\p{L}abc", "[a[b]]cde")
    } == {MATCH_ALL}


def test_postings_are_intersected(spark):
    docs_df = create_documents_df(
        spark, [(1, "AKIA"), (2, "aki"), (3, "kia, aki"), (64, "kia"), (-1, "akia")]
    )
    query = build_trigram_query("AKIA")
    candidates_df = compute_candidate_bitmaps(
        build_trigram_postings(docs_df, query.trigrams()), [query]
    )
    assert_same_rows(candidates_df, [(0, [0b1010]), (-1, [-(2**63)])])


def test_indexed_scan_matches_brute_force_scan(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *SAMPLE_SECRETS.values(),
        "token=token: abcdefgh",
        "f" * 300_000,
        "é token=abcdef " * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "secret: abcdef"),
        (5, "AKIA" + "Q" * 16),
        (5, "AKIA" + "Q" * 16),
    ]
    docs_df = create_documents_df(spark, rows)
    scanned_df = with_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert_no_python_udfs(scanned_df)
    assert_same_rows(
        scanned_df.select("doc_id", "secrets"),
        [(doc_id, find_all_spans(text or "")) for doc_id, text in rows],
    )
    assert all(
        find_all_spans(sample) == [(0, len(sample), kind)]
        for kind, sample in SAMPLE_SECRETS.items()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    clean_text = random_text(random.Random(8), 50)
    texts = [
        f"😀 token = '{'a' * 30}'\ufeff and AKIA{'Q' * 16}\ufeffé",
        clean_text,
        None,
        "",
        "secret=abcdef",
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    redacted_df = redact_secrets(docs_df)
    expected = [
        "😀 [ASSIGN]'\ufeff and [ACCESS]\ufeffé",
        clean_text,
        None,
        "",
        "[ASSIGN]",
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected))
    assert_same_rows(redacted_df.drop("text"), docs_df.drop("text"))


@pytest.mark.parametrize("rules", [RULES, [Rule("digits", "[0-9]+")]])
def test_empty_input_returns_no_rows(spark, rules):
    assert with_secrets(create_documents_df(spark, []), rules).collect() == []


def test_secret_spans_query_counts_and_hashes_base_spans(spark, corpus_folder):
    def serialize_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    expected = []
    for row in read_table(spark, corpus_folder, "documents").collect():
        base_spans = find_base_spans(row.text or "")
        counts = [
            sum(span[2] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                *counts,
                digest,
                serialize_spans(find_all_spans(row.text or "")),
            )
        )
    assert_same_rows(secret_spans(spark, corpus_folder), expected)
