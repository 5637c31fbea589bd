"""Byte-pair encoding and decoding of documents, matching the output of the tokenizers library.

This module implements merging and decoding. Word splitting uses the tokenizer file's own normalizer
and pre-tokenizer, so Unicode is classified exactly as it was when the vocabulary was trained.

Rows are processed independently, without a shuffle and regardless of id. Special tokens in the text
are encoded to their ids and preserved on decoding, but never inserted. Out-of-vocabulary ids are
skipped when decoding.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tieout.llm.merges import MergeTable
from tieout.llm.support.columns import doc_id, text_bytes
from tieout.llm.support.tasks import list_array, map_chunks, get_offsets
from tieout.llm.tokenizing import TokenizerFile, WordwiseEncoder

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, ids``."""
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = tokenizer_file.load(BytePairCodec).encode(chunk["text"])
        return {"doc_id": chunk["doc_id"], "ids": ids}

    input_df = docs.select(doc_id(), text_bytes())
    return map_chunks(
        input_df, encode_chunk, "doc_id long, ids array<int>", afresh=False
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``. Null ``ids`` decode to an empty string."""
    tokenizer_file = TokenizerFile(encoded.sparkSession, tokenizer_path)

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "text": tokenizer_file.load(BytePairCodec).decode(chunk["ids"]),
        }

    input_df = encoded.select(
        doc_id(), coalesce("ids", array()).cast("array<int>").alias("ids")
    )
    return map_chunks(
        input_df, decode_chunk, "doc_id long, text string", "ids", afresh=False
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, ids, decoded`` for each row in a single pass, to inspect model input."""
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    def round_trip_chunk(chunk: pa.RecordBatch) -> dict:
        codec = tokenizer_file.load(BytePairCodec)
        ids = codec.encode(chunk["text"])
        return {"doc_id": chunk["doc_id"], "ids": ids, "decoded": codec.decode(ids)}

    schema = "doc_id long, ids array<int>, decoded string"
    return map_chunks(
        docs.select(doc_id(), text_bytes()), round_trip_chunk, schema, afresh=False
    )


class BytePairCodec(WordwiseEncoder):
    """Codec for the BPE model in a ``tokenizer.json``, with an optional byte-level decoder."""

    # Limit the cache size: misses are cheap here, and the merge tables also need memory.
    cached_words = 330_000

    def __init__(self, content: str) -> None:
        super().__init__(content)
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]
        vocabulary = config["model"]["vocab"]

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(merges)
        self._inner_symbols = _symbol_ids(vocabulary, "")
        self._last_symbols = _symbol_ids(
            vocabulary, model.get("end_of_word_suffix") or ""
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._is_byte_level = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._is_byte_level else str.encode
        bytes_by_id = {
            id_: to_bytes(token) for token, id_ in {**vocabulary, **self._added}.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        pieces, added_ids, word_offsets = self._all_pieces(words)
        piece_offsets = np.cumsum([0, *map(len, pieces)])
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_indices = piece_offsets[1:] - 1
        symbols[last_indices] = self._last_symbols.take(
            code_points[last_indices], mode="clip"
        )
        symbols[last_indices[list(added_ids)]] = list(added_ids.values())

        # Drop out-of-vocabulary characters before merging.
        piece_offsets = _prefix_counts(symbols >= 0)[piece_offsets]
        tokens = self._merges.apply(symbols[symbols >= 0], np.diff(piece_offsets))
        packed = tokens[tokens >= 0].astype(np.int32).tobytes()
        byte_offsets = (
            4 * _prefix_counts(tokens >= 0)[piece_offsets[word_offsets]]
        ).tolist()
        return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Without a decoder, tokens are joined by spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = get_offsets(ids)
        is_token = self._is_token.take(flat_ids.view(np.uint32), mode="clip")
        lengths = np.diff(_prefix_counts(is_token)[offsets - offsets[0]])
        token_bytes = list_array(self._spellings.take(flat_ids[is_token]), lengths)
        if not self._is_byte_level:
            return pc.binary_join(token_bytes, b" ").view(pa.string())
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _all_pieces(
        self, words: list[str]
    ) -> tuple[list[str], dict[int, int], list[int]]:
        """Pre-tokenize words into pieces. Merges never cross a piece boundary.

        Returns:
            The pieces of all words; a mapping from placeholder piece index to added token id;
            and the word boundaries as offsets into the pieces, starting at 0.
        """
        pieces: list[str] = []
        added_ids, word_offsets = {}, [0]
        for word in words:
            for part in self._around_added.split(word):
                if part in self._added:
                    added_ids[len(pieces)] = self._added[part]
                    pieces.append("?")
                elif part:
                    pieces += self.plain_pieces(part) or self.pieces(part)
            word_offsets.append(len(pieces))
        return pieces, added_ids, word_offsets


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    token_options = [
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *["normalized"] * bool(config["normalizer"]),
    ]
    checks = {
        "a model other than BPE": "merges" not in model,
        "no pre-tokenizer": not config["pre_tokenizer"],
        "its decoder": (config["decoder"] or {}).get("type", "ByteLevel")
        != "ByteLevel",
        **{option: model.get(option) for option in _UNSUPPORTED_OPTIONS},
        **{
            option: any(token[option] for token in added_tokens)
            for option in token_options
        },
    }
    if unsupported := [
        name for name, is_unsupported in checks.items() if is_unsupported
    ]:
        raise ValueError(
            f"This tokenizer file is not supported: {', '.join(unsupported)}"
        )


def _symbol_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character + ``suffix``, or -1. The last entry is -1."""
    char_ids = {
        ord(token[0]): id_ for token, id_ in vocabulary.items() if token[1:] == suffix
    }
    ids = np.full(max(char_ids) + 2, -1, np.int64)
    ids[list(char_ids)] = list(char_ids.values())
    return ids


def _prefix_counts(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _build_byte_decoder() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onward to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


_BYTE_DECODER = _build_byte_decoder()


def _token_to_bytes(token: str) -> bytes:
    if all(char in _BYTE_DECODER for char in token):
        return bytes(map(_BYTE_DECODER.__getitem__, token))
    return token.encode()
