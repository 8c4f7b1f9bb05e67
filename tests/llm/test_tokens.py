"""Compare the vectorized BPE encoder with the reference implementation in the tokenizers library."""

import json
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopflow.llm.arrays import Ragged
from stopflow.llm.documents import read_table
from stopflow.llm.queries import token_counts
from stopflow.llm.seams import MergeBoundaries
from stopflow.llm.tokens import (
    BytePairEncoder,
    resolve_tokenizer_path,
    with_token_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support.compare import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "'ve",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "\x85",
    "aaa",
    "1",
    "²",
    "!",
    "é",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\u3000",
    "\u0301",
    "the",
    "=",
    "0",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return BytePairEncoder(tokenizer_path)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference(encoder, library_ids, texts):
    batch = Ragged.from_bytes(pa.array(texts, pa.string()))
    expected = list(map(library_ids, texts))
    assert encoder.encode(batch).to_lists().to_pylist() == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "parts",
    [
        string.ascii_letters,
        "ACGT",
        string.digits,
        "-=*#.",
        "的一是不了人我在有他这中大来",
        "のにはをたがでーン",
        "оеаинтсрвл",
    ],
)
def test_encoding_text_without_spaces_matches_reference(encoder, library_ids, parts):
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=length)) for length in (*range(60), 100_000)]
    assert encoder.encode(
        Ragged.from_bytes(pa.array(texts))
    ).to_lists().to_pylist() == list(map(library_ids, texts))


def test_encoding_concatenated_vocabulary_tokens_matches_reference(
    encoder, library_ids, tokenizer_path
):
    ascii_tokens = [
        token
        for token in json.loads(Path(tokenizer_path).read_text("utf-8"))["model"][
            "vocab"
        ]
        if token.isascii()
    ]
    text = "".join(
        random.Random(3).choices(list(filter(str.isalpha, ascii_tokens)), k=20_000)
    )
    assert encoder.encode(
        Ragged.from_bytes(pa.array([text]))
    ).values.tolist() == library_ids(text)


def test_splits_only_long_pretokens_where_no_merge_applies():
    boundaries = MergeBoundaries([(b"a", b"b"), (b"ab", b"c")], short_bytes=3)
    data = np.frombuffer(b"xyz" + b"abcbcab", np.uint8)
    assert boundaries.refine(data, np.array([0, 3, 10])).tolist() == [0, 3, 6, 7, 8, 10]


def test_long_special_token_is_not_split(tokenizer_path, tmp_path):
    special_token = "<|a_special_token_with_a_long_name|>"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_special_tokens([special_token])
    tokenizer.save(path := str(tmp_path / "vocabulary.json"))
    assert BytePairEncoder(path).count(
        Ragged.from_bytes(pa.array([f"a{special_token}b"]))
    ).tolist() == [3]


def test_counts_tokens_for_edge_cases_long_texts_and_duplicate_ids(
    spark, tokenizer_path, library_ids
):
    rng = random.Random(1)
    long_texts = [
        random_text(rng, 700_000),
        "a" * 300_001,
        "".join(rng.choices("abcdefgh", k=20_000)),
        " " * 5000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts, "it's <|endoftext|>'s"]),
        (None, "no id"),
        (3, "x"),
    ]
    docs_df = create_documents_df(spark, rows)
    counts_df = with_token_counts(docs_df, tokenizer_path)
    assert counts_df.columns == docs_df.columns
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in rows],
    )


def test_invalid_utf8_counts_as_replacement_characters(
    spark, tokenizer_path, library_ids
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert with_token_counts(docs_df, tokenizer_path).select("n_tokens").first()[
        0
    ] == len(library_ids("a�b"))


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert (
        with_token_counts(create_documents_df(spark, []), tokenizer_path).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_covers_every_document(spark, corpus_folder, library_ids):
    rows = (
        read_table(spark, corpus_folder, "documents").select("doc_id", "text").collect()
    )
    counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        token_counts(spark, corpus_folder), [(*row, row[2] > 512) for row in counts]
    )
