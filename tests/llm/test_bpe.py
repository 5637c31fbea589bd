"""Test byte-pair encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tieout.llm import merges
from tieout.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tieout.llm.queries import bpe_round_trip
from tieout.llm.tokenizing import WordwiseEncoder, default_tokenizer_path

FRAGMENTS = [*"aAeé'. ,!1\n\t", "the", "'s", "ß", "́", " ", "<|endoftext|>", "aaaa"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        BytePairCodec(tokenizer_json),
        WordwiseEncoder(tokenizer_json),
    )


def assert_matches_reference_tokenizer(encoders, texts):
    reference, codec, wordwise = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(to_binary_array(texts))
    assert (
        ids.to_pylist()
        == wordwise.encode(to_binary_array(texts)).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_matches_reference(encoders, texts):
    assert_matches_reference_tokenizer(encoders, texts)


def test_edge_case_texts_and_long_words_match_reference(encoders):
    runs = [
        char * length for char in "a!é" for length in (2, 3, 31, 32, 63, 64, 65, 5000)
    ]
    unicode_text = " ".join(
        f"{chr(codepoint)}a{chr(codepoint)}." for codepoint in range(0x600)
    )
    long_word = "".join(words(8000, 0))
    assert_matches_reference_tokenizer(
        encoders, [*filter(None, EDGE_CASE_TEXTS), *runs, unicode_text, long_word]
    )


def test_decode_handles_out_of_vocabulary_ids_and_invalid_utf8(encoders):
    reference, codec, _ = encoders
    rng = random.Random(0)
    ids = [
        [],
        [10**6],
        *([rng.randrange(limit) for _ in range(40)] for limit in (256, 60_000)),
    ]
    decoded = codec.decode(pa.array([*ids, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [*reference.decode_batch(ids, False), ""]


def test_full_cache_does_not_affect_output(encoders, monkeypatch):
    for encoder in encoders[1:]:
        monkeypatch.setattr(encoder, "cached_words", 40)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(encoders, [random_text(100, seed)])


def test_rank_array_and_heap_match_for_shuffled_merge_rules(monkeypatch):
    rng = random.Random(1)
    table = [
        (rng.randrange(new_id), rng.randrange(new_id), new_id)
        for new_id in range(2, 12)
    ]
    table = merges.MergeTable(rng.sample(table, len(table)))
    lengths = np.array([rng.randrange(40) for _ in range(300)])
    symbols = np.array([rng.randrange(2) for _ in range(lengths.sum())])
    scan_result = table.apply(symbols, lengths)
    monkeypatch.setattr(merges, "SHORT_WORD_SYMBOLS", 0)
    assert (scan_result == -1).any() and scan_result.tolist() == table.apply(
        symbols, lengths
    ).tolist()


def test_rejects_unsupported_tokenizer():
    config = json.loads(Path(default_tokenizer_path()).read_text("utf-8"))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        BytePairCodec(json.dumps(config))


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, random_text(500, 3) * 400),
    ]
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, rows)).coalesce(1), str(path)
    )
    decoded_df = decode_documents(encoded_df, path.as_uri())
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_query_matches_reference_tokenizer(spark, small_dir, small_corpus, tokenizer):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert to_multiset(bpe_round_trip(spark, small_dir)) == to_multiset(
        build_expected_row(*row) for row in small_corpus
    )


def test_empty_table(spark):
    assert encode_documents(documents(spark, []), default_tokenizer_path()).isEmpty()
