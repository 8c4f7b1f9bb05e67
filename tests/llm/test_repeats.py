"""Test suffix-array deduplication against a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopflow.llm.blocks import TextBlocks
from stopflow.llm.documents import read_table
from stopflow.llm.queries import repeat_removal
from stopflow.llm.repeats import _locate_repeats, remove_repeats, find_repeat_groups
from stopflow.llm.suffixes import START_SENTINEL, find_maximal_intervals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support.compare import assert_same_rows


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def generate_overlapping_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passage = random_text(rng, 40)
    original = random_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 30,
        *[apply_random_edits(rng, original, 3) for _ in range(40)],
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(60)
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "a" * 50_000,
        "ab" * 400,
        "word " * 900,
        random_text(rng, 30) * 9,
    ]
    texts += [
        passage[:60],
        passage[60:120],
        passage[:120],
        random_text(rng, 40_000) + original,
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(10)]
    return list(zip(rng.sample(range(-100, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "segments_per_shard"), [(100, 10_000), (100, 5), (13, 20), (1, 10_000)]
)
def test_removal_matches_brute_force_across_shard_sizes(
    spark, width, segments_per_shard
):
    rows = generate_overlapping_corpus(width)
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), width, segments_per_shard),
        brute_force(rows, width),
    )


def test_periodic_text_is_deduplicated_exactly_with_few_intermediate_rows(spark):
    rng = random.Random(4)
    patterns = [
        " ",
        "=-",
        "é",
        "0, ",
        *["".join(rng.choices("abc", k=period)) for period in range(5, 80, 3)],
    ]
    texts = [
        f"{random_text(rng, 5)}{pattern * (size // len(pattern))}{random_text(rng, 5)}"
        for pattern in patterns
        for size in (170, 900)
    ]
    rows = list(enumerate([*texts, " " * 300_000, "".join(texts)]))
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)), brute_force(rows, 100)
    )
    assert (
        _locate_repeats(
            TextBlocks.of(create_documents_df(spark, [(1, " " * 300_000)])), 100, 10_000
        ).count()
        == 2
    )


@given(st.text("abc", max_size=30), st.integers(1, 3))
def test_maximal_intervals_match_brute_force(text, min_length):
    data = text.encode()
    preceding_bytes = np.array([START_SENTINEL, *data][: len(data)])
    suffix_array, intervals = find_maximal_intervals(
        [data[start:] for start in range(len(data))], preceding_bytes, min_length
    )
    offsets_by_substring = defaultdict(list)
    for start in range(len(data)):
        for end in range(start + min_length, len(data) + 1):
            offsets_by_substring[data[start:end]].append(start)
    expected = [
        (len(substring), offsets)
        for substring, offsets in offsets_by_substring.items()
        if len({preceding_bytes[i] for i in offsets}) > 1
        and len({data[i:][: len(substring) + 1] for i in offsets}) > 1
    ]
    assert sorted(
        (length, sorted(suffix_array[low:high])) for length, low, high in intervals
    ) == sorted(expected)


def test_repeat_group_lists_all_occurrences(spark):
    rows = generate_overlapping_corpus(5)
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_documents_df(spark, rows), segments_per_shard=50
    ).collect():
        groups[row.first_doc_id, row.first_start, row.length, row.occurrences].append(
            (row.doc_id, row.start)
        )
    assert any(
        len({doc_id for doc_id, _ in locations}) >= 60 for locations in groups.values()
    )
    for (*first_location, length, occurrences), locations in groups.items():
        assert (
            length >= 100
            and len(set(locations)) == len(locations) == occurrences > 1
            and list(min(locations)) == first_location
        )
        assert (
            len(
                {
                    bytes_by_doc[doc_id][start : start + length]
                    for doc_id, start in locations
                }
            )
            == 1
        )


def test_long_passage_forms_single_maximal_repeat_group(spark):
    rng = random.Random(1)
    passage = random_text(rng, 300)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"<{passage}>"),
            (2, f"(({passage})"),
            (3, f"{passage}>{random_text(rng, 50)}"),
        ],
    )
    group = (len(passage.encode()), 1, 1, 3)
    assert_same_rows(
        find_repeat_groups(docs_df).filter("occurrences = 3"),
        [(1, 1, *group), (2, 2, *group), (3, 0, *group)],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = random_text(random.Random(0), 50)
    rows = [(1, text), (2, text), (3, None), (3, "another text under the same id")]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, [*rows, *rows, (None, text)])),
        brute_force(rows, 100),
    )
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_query_hashes_retained_bytes(spark, corpus_folder):
    rows = (
        read_table(spark, corpus_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 100)
    ]
    assert_same_rows(repeat_removal(spark, corpus_folder), expected)
