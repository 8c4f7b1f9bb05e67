"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stopflow.llm.documents import read_table
from stopflow.llm.jaccard import (
    _SelfJoin,
    drop_near_duplicates,
    jaccard_components,
    jaccard_groups,
)
from stopflow.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plain import connected_components


def brute_force(
    rows: list[tuple], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    min_similarity = Fraction(threshold)
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    links = [
        {left, right}
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and overlap
        >= min_similarity
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    groups = connected_components(links)
    degrees = Counter(doc_id for link in links for doc_id in link)
    return [
        (doc_id, len(shingles), min(groups.get(doc_id, [doc_id])), degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    chain_words = random_words(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [original] * 25 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(60)]
    texts += ["x" * 100 + suffix for suffix in "aab"]
    return list(zip(rng.sample(range(-100, 2000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("threshold", "width", "shingles_per_tile"),
    [("0.75", 5, 200_000), ("0.75", 5, 5000), ("0.5", 2, 9000), ("1", 1, 10**6)],
)
def test_groups_and_link_counts_match_brute_force_across_tile_sizes(
    spark, threshold, width, shingles_per_tile
):
    rows = generate_near_duplicates(width)
    groups_df = jaccard_groups(
        create_documents_df(spark, rows), float(threshold), width, shingles_per_tile
    )
    assert_same_rows(groups_df, brute_force(rows, threshold, width))


@pytest.mark.parametrize(
    ("threshold", "width", "shingles_per_tile"), [("0.75", 5, 3000), ("0.5", 2, 4000)]
)
def test_components_match_brute_force(spark, threshold, width, shingles_per_tile):
    rows = generate_near_duplicates(width)
    components_df = jaccard_components(
        create_documents_df(spark, rows), float(threshold), width, shingles_per_tile
    )
    assert_same_rows(
        components_df, [row[:3] for row in brute_force(rows, threshold, width)]
    )


def test_join_collapses_template_variants(spark):
    rng = random.Random(21)
    similar_template, included_template, omitted_template = (
        " ".join(random_words(rng, 44)) for _ in range(3)
    )

    def generate_variants(
        template: str, prefix: str, num_unique_words: int
    ) -> list[str]:
        return [
            " ".join(
                [
                    template,
                    *[f"{prefix}{variant_id}-{i}" for i in range(num_unique_words)],
                ]
            )
            for variant_id in range(80)
        ]

    # Variants with ten unique words no longer match each other, but still match the bare template.
    texts = [
        *generate_variants(similar_template, "a", 2),
        *generate_variants(included_template, "b", 10),
        included_template,
        *generate_variants(omitted_template, "c", 10),
    ]
    rows = list(enumerate([*texts, *texts[::7]]))
    join = _SelfJoin(create_documents_df(spark, rows), 0.75, 5, shingles_per_tile=1000)
    links_df = join.all_links()
    assert links_df.count() == 2
    assert_same_rows(join.groups(links_df), brute_force(rows))


def test_large_cluster_is_connected_with_linear_work(spark):
    rng = random.Random(22)
    original = random_text(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(600)]
    join = _SelfJoin(create_documents_df(spark, rows), 0.75, 5, shingles_per_tile=8000)
    connecting_links_df = join.connecting_links()
    assert 3 * connecting_links_df.count() < join.all_links().count()
    assert_same_rows(
        join.groups(connecting_links_df).drop("n_links"),
        [row[:3] for row in brute_force(rows)],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "a b c d e f")]
    assert_same_rows(
        jaccard_groups(create_documents_df(spark, rows)),
        [(1, 4, 1, 1), (2, 3, 1, 1), (3, 2, 3, 0)],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (None, "same text"),
        (2, None),
        (2, None),
        (1, "something else"),
    ]
    expected = [(1, 1, 1, 1), (1, 1, 1, 1), (2, 0, 2, 0), (2, 0, 2, 0), (1, 1, 1, 0)]
    assert_same_rows(jaccard_groups(create_documents_df(spark, rows)), expected)
    assert jaccard_groups(create_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (5, "a b"),
            (3, "A  b"),
            (3, "A  b"),
            (None, "c"),
            (7, ""),
            (8, None),
            (9, "d"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, "A  b"), (7, ""), (8, None), (9, "d")],
    )


def test_query_groups_every_document(spark, corpus_folder):
    rows = (
        read_table(spark, corpus_folder, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(near_duplicate_groups(spark, corpus_folder), brute_force(rows))
