"""Tests for vectorised word tokenisation and text batching."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.arrays import split_words, iter_text_blocks


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbé \n\x00", max_size=40), min_size=1, max_size=8))
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["left out", *texts]).slice(1))
    expected = [text.encode().lower().split() for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    word_hash_pairs = set(zip(all_words, words.hashes, strict=True))
    assert len(word_hash_pairs) == len(set(all_words)) == len(set(words.hashes))


def test_blocks_preserve_whole_texts_in_order():
    texts = ["x" * size for size in (0, 5_000, 10, 700, 700, 0, 3_000)]
    blocks = list(
        iter_text_blocks([pa.record_batch({"text": texts})], block_bytes=1_024)
    )
    assert len(blocks) > 2
    assert [text for block in blocks for text in block["text"].to_pylist()] == texts
