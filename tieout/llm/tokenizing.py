"""Broadcast tokenizer files to the executors and encode texts using a word-level cache."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tieout.distributed.files import FileSystem
from tieout.llm.support.tasks import flatten_bytes, list_array, get_offsets
from tieout.llm.support.workers import get_or_build_cached

T = TypeVar("T")

_CACHED_WORD_BYTES = 48

_BEFORE_SINGLE_SPACE = re.compile(rb"(?<=[!-~])(?= [!-~])")
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")
_PROBE_TEXT = "It's 12 o'clock,  so\twe  \n\n go (now) . Déjà vu!\r\n\x0b\x0c end "


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TokenizerFile:
    """A ``tokenizer.json``, read once and broadcast.

    The broadcast size scales with the vocabulary. ``path`` is a local path or a URI that Spark can
    read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if urlparse(str(path)).scheme:
            content = FileSystem(spark, path).read_text(path)
        else:
            content = Path(path).read_text(encoding="utf-8")
        self.sha256 = hashlib.sha256(content.encode()).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def load(self, factory: Callable[[str], T]) -> T:
        """Return ``factory`` applied to the file content, cached on the worker across tasks."""
        return get_or_build_cached(
            (self.sha256, factory), lambda: factory(self._content.value)
        )


class WordwiseEncoder:
    """Encodes texts with the tokenizers library, without special tokens, truncation or padding.

    Most words repeat, so texts are split at the tokenizer's own word boundaries and only the words
    missing from a bounded cache are encoded.
    """

    # Maximum number of cache entries, about 130 MB per worker.
    cached_words = 690_000

    def __init__(self, content: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        split_funcs = (
            pc.ascii_split_whitespace,
            _split_before_single_spaces,
            _to_singleton_lists,
        )
        self._cut = next(filter(self._is_harmless, split_funcs))
        self._plain_letters = self._learn_plain_letters()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        word_lists = self._cut(texts.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._look_up(distinct_words), pa.binary()).take(
            words.indices
        )
        ids, word_offsets = flatten_bytes(packed_ids)
        return list_array(
            ids.view(np.int32), np.diff(word_offsets[get_offsets(word_lists)]) // 4
        )

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        tokenize = self.library.model.tokenize
        encoded = []
        for word in words:
            if pieces := self.plain_pieces(word):
                ids = [token.id for piece in pieces for token in tokenize(piece)]
            else:
                ids = self._library_ids(word)
            encoded.append(array("i", ids).tobytes())
        return encoded

    def pieces(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens using the tokenizer's normalizer and pre-tokenizer."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

    def plain_pieces(self, word: str) -> list[str] | None:
        """Pre-tokenize a word of Latin letters with an optional trailing punctuation mark.

        This is a fast path for ``pieces``, and returns None when it does not apply.
        """
        if self._plain_letters and (match := _PLAIN_WORD.fullmatch(word)):
            return [
                group.translate(self._plain_letters)
                for group in match.groups()
                if group
            ]
        return None

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        packed_ids = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_ids = self.encode_words(
            [words[index].decode(errors="replace") for index in miss_indices]
        )
        for index, ids in zip(miss_indices, new_ids):
            packed_ids[index] = ids
            if len(words[index]) <= _CACHED_WORD_BYTES:
                cache[words[index]] = ids
        if len(cache) > self.cached_words:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(cache) - self.cached_words * 3 // 4):
                cache.popitem()
        return packed_ids

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _is_harmless(self, split_func: Callable[[pa.Array], pa.ListArray]) -> bool:
        """Check that splitting with ``split_func`` preserves the token ids of the probe text.

        A tokenizer may drop whitespace, attach it to the next word, or do neither.
        """
        words = split_func(pa.array([_PROBE_TEXT])).flatten().to_pylist()
        return self._library_ids(_PROBE_TEXT) == [
            i for word in words for i in self._library_ids(word)
        ]

    def _learn_plain_letters(self) -> dict[int, str]:
        """Build the character translation table for ``plain_pieces``.

        The table is empty if the tokenizer does not normalize these characters independently and
        split off trailing punctuation, or if an added token could occur inside a plain word.
        """
        char_map = {
            ord(char): "".join(self.pieces(char)) for char in _LETTERS + _PUNCTUATION
        }
        probe_word = _LETTERS + _LETTERS[::-1]
        normalizes_per_char = all(
            self.pieces(probe_word + mark)
            == [probe_word.translate(char_map), char_map[ord(mark)]]
            for mark in _PUNCTUATION
        )
        added_tokens = self.library.get_added_tokens_decoder().values()
        has_plain_added_token = any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        return char_map if normalizes_per_char and not has_plain_added_token else {}


def _split_before_single_spaces(texts: pa.Array) -> pa.ListArray:
    words = map(_BEFORE_SINGLE_SPACE.split, texts.view(pa.binary()).to_pylist())
    return pa.array(words, pa.list_(pa.binary())).view(pa.list_(pa.string()))


def _to_singleton_lists(texts: pa.Array) -> pa.ListArray:
    return list_array(texts, np.ones(len(texts), int))
