"""Tests that per-task deduplication counts every duplicate while using bounded memory."""

import pyarrow as pa
import pytest

from stopflow.llm.blocks import COPIES_SCHEMA, _combine_duplicates


@pytest.mark.parametrize(("remembered", "texts_sent"), [(100, 3), (2, 5)])
def test_counts_all_duplicates_across_cache_resets(remembered, texts_sent):
    rows = [
        {"digest": text.encode(), "doc_id": -i, "copies": 1, "text": text}
        for i, text in enumerate("aabbcbaaa")
    ]
    batches = pa.Table.from_pylist(rows, COPIES_SCHEMA).to_batches(max_chunksize=3)
    combined_df = pa.Table.from_batches(
        _combine_duplicates(batches, remembered)
    ).to_pandas()
    totals_df = combined_df.groupby("digest").agg(
        {"text": "first", "doc_id": "min", "copies": "sum"}
    )
    assert totals_df.values.tolist() == [["a", -8, 5], ["b", -5, 3], ["c", -4, 1]]
    assert combined_df.text.count() == texts_sent
