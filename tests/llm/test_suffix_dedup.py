"""Tests for duplicate substring removal and its suffix sort against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from contextlib import ExitStack
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    random_text,
    with_clashing_columns,
)
from tieout.llm.queries import repeated_passage_removal
from tieout.llm.repeat_candidates import WindowLayout, find_candidate_segments
from tieout.llm.suffix_dedup import remove_duplicate_substrings
from tieout.llm.suffix_sort import find_repeated_prefixes
from tieout.llm.support.packets import pack, unpack


def repeated_starts(texts: list[bytes], length: int) -> list[list[int]]:
    ngrams = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [
        [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    ]


def brute_force(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    results = []
    for (doc_id, _), text, starts in zip(rows, texts, repeated_starts(texts, length)):
        removal_mask = bytearray(len(text))
        for start in starts:
            removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, kept_bytes))
    return results


def collect_dedup_results(docs, length: int) -> Counter:
    rows = remove_duplicate_substrings(docs, length).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_query_matches_brute_force(spark, small_dir, small_corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(small_corpus, 200)
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, *_ in expected)
    assert to_multiset(repeated_passage_removal(spark, small_dir)) == to_multiset(
        expected
    )


def test_edge_cases_across_many_tasks(cramped_spark):
    passage = random_text(150, 1)
    long_text = random_text(25_000, 2)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        # One byte below the minimum length, exactly at it, and split across two documents.
        *(f"{marker}{random_text(40, 4)[:199]}{marker}" for marker in "12"),
        *(f"{marker}{random_text(40, 5)[:200]}{marker}" for marker in "34"),
        *(
            random_text(60, 6)[:300],
            random_text(60, 6)[:150],
            random_text(60, 6)[150:300],
        ),
        # Self-overlapping duplicates, and duplicates that end inside a multi-byte character.
        *("a" * 200, "b" * 201, "xyz" * 500, "\x00" * 700, random_text(50, 7) * 3),
        *(f"{letter}{random_text(45, 8)}{letter}" for letter in "éèũ"),
        # Excerpts of one passage with random boundaries, and excerpts at large offsets in a long text.
        *(
            f"{n} {passage[rng.randrange(700) :][: rng.randint(190, 260)]}"
            for n in range(40)
        ),
        *(f"{n}:{long_text[n * 4999 : n * 4999 + 195 + n]};" for n in range(34)),
        long_text,
        *[random_text(80, 9)] * 30,
    ]
    duplicate_row = (900, random_text(50, 10))
    null_id_text = random_text(50, 11)
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (900, random_text(50, 12))]
    rows += [(None, null_id_text), (None, f"{null_id_text}!")]
    docs = with_clashing_columns(documents(cramped_spark, rows))
    assert collect_dedup_results(docs, 200) == to_multiset(brute_force(rows, 200))


def test_heavily_duplicated_rows_and_null_id_checksum_collisions(spark):
    text = random_text(60, 1)
    suffix = random_text(50, 2)
    rows = [
        *[(1, text), (None, text)] * 3000,
        (2, f"{text[30:290]}!"),
        (3, f"plumless{suffix}"),
    ]
    # These two words have the same CRC-32.
    rows += [(None, f"{word}{suffix}") for word in ("plumless", "buckeroo")]
    assert collect_dedup_results(documents(spark, rows), 200) == to_multiset(
        brute_force(rows, 200)
    )


def test_candidate_segments_are_not_emitted_per_duplicate_row(spark):
    docs = documents(spark, [(1, random_text(60, 1))] * 5000)
    keyed_df = docs.selectExpr(
        "doc_id AS doc_key", "crc32(text) AS text_crc", "binary(text) AS text"
    )
    assert find_candidate_segments(keyed_df, WindowLayout(200)).count() < 500


@pytest.mark.parametrize("length", [1, 23])
def test_short_minimum_lengths_match_brute_force(cramped_spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", [5, 1], k=rng.randrange(300)))) for n in range(30)
    ]
    rows.append((30, "only"))
    assert collect_dedup_results(documents(cramped_spark, rows), length) == to_multiset(
        brute_force(rows, length)
    )


def test_suffix_sort_alone_finds_all_duplicates(spark):
    rng, length = random.Random(0), 28
    texts = [
        bytes(rng.choices([0, 255], [12, 1], k=size)) for size in (900, 901, 902, 28)
    ]
    texts += [b"abc" * 200, bytes(500), rng.randbytes(100) * 2]
    rows = [
        (n, text, pack(np.arange(len(text) - length + 1)))
        for n, text in enumerate(texts)
    ]
    blocks = spark.createDataFrame(
        rows, "part int, text binary, starts binary"
    ).coalesce(2)
    with ExitStack() as stack:
        matches = dict(
            find_repeated_prefixes(blocks, len(texts), length, stack).collect()
        )
    offsets = [
        unpack(np.int64, matches[n]).tolist() if n in matches else []
        for n in range(len(texts))
    ]
    assert offsets == repeated_starts(texts, length)


def test_empty_table(spark):
    assert not collect_dedup_results(documents(spark, []), 200)
