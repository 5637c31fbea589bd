"""Round-trip tests for directly addressable codes and token folders."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
)
from tieout.llm.addressable_codes import AddressableCodes, encode_ids
from tieout.llm.queries import token_stream
from tieout.llm.token_files import TokenFolder, write_tokens
from tieout.llm.tokenizing import default_tokenizer_path


def skewed_ids(count: int, bits: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    ids = rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    return ids.astype(np.uint32)


def expected_stream(rows, tokenizer, end_id: int) -> list[tuple]:
    stream, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        stream.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return stream


@pytest.mark.parametrize("bits", [0, 1, 16, 32])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 512, 513, 5000])
def test_ids_round_trip_with_sequential_and_random_access(count, bits):
    ids = skewed_ids(count, bits)
    codes = AddressableCodes(encode_ids(ids))
    positions = np.random.default_rng(0).permutation(count)
    assert codes.all().tolist() == ids.tolist()
    assert codes.at(positions).tolist() == ids[positions].tolist()


def test_small_ids_use_fewer_bytes_than_fixed_width_encoding():
    assert len(encode_ids(skewed_ids(100_000, 16))) < 0.75 * 2 * 100_000


def test_rejects_out_of_range_positions_and_corrupt_bytes():
    encoded = encode_ids(skewed_ids(100, 16))
    for position in (-1, 100):
        with pytest.raises(IndexError):
            AddressableCodes(encoded).at([position])
    for corrupted in (encoded[:-8], encoded[8:]):
        with pytest.raises(ValueError):
            AddressableCodes(corrupted)


def test_edge_case_rows_are_stored_in_order_and_addressable(spark, tmp_path, tokenizer):
    rows = [
        (None, "first"),
        (-5, random_text(300, 1) * 700),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (70, "a"),
        (70, "a"),
        (70, "b"),
        *((n, random_text(n, n)) for n in range(100, 160)),
    ]
    docs = with_clashing_columns(documents(spark, reversed(rows)))
    write_tokens(docs, tmp_path, default_tokenizer_path(), 70_000, segment_bytes=2000)

    tokens = TokenFolder(spark, tmp_path)
    expected = expected_stream(rows, tokenizer, 70_000)
    assert to_multiset(tokens.documents()) == to_multiset(expected)
    stream = np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    assert (tokens.n_tokens, tokens.end_id) == (len(stream), 70_000)
    positions = spark.range(-97, len(stream) + 500, 97).toDF("position")
    assert to_multiset(tokens.tokens_at(positions.union(positions))) == to_multiset(
        list(enumerate(stream))[::97]
    )


def test_query_matches_reference_tokenizer(spark, small_dir, small_corpus, tokenizer):
    expected = expected_stream(small_corpus, tokenizer, 2)
    checksums = ((*row, zlib.crc32(ids)) for *row, ids in expected)
    assert to_multiset(token_stream(spark, small_dir)) == to_multiset(checksums)


def test_empty_stream_is_valid_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished token stream"):
        TokenFolder(spark, tmp_path)
    tokens = write_tokens(documents(spark, []), tmp_path, default_tokenizer_path(), 2)
    assert tokens.n_tokens == 0 and tokens.documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), tmp_path, default_tokenizer_path(), 2)
