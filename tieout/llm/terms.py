"""Extract term and style features from text for a linear model.

Text is lowercased and split on whitespace and ASCII punctuation. Each word yields a whole-word term,
marked by a trailing space, and several prefixes, so that a model can learn stems in any language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.support.arrays import is_run_start

_STEM_LENGTHS = range(3, 9)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from both ends of each word.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¿¡…–—"
_STYLE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    " ",
    "\n",
    ".",
)


class Words:
    """A batch of UTF-8 texts split into words for feature extraction.

    Attributes:
        per_text: The number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.to_pylist()
        cleaned = (text.translate(_PUNCTUATION_TO_SPACE) for text in self._texts)
        lowercased = [
            text.decode(errors="replace").lower().strip() or None for text in cleaned
        ]
        word_lists = pc.utf8_split_whitespace(pa.array(lowercased, pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self._rows = word_lists.value_parent_indices().to_numpy()
        self._codes = encoded.indices.to_numpy()
        self._distinct = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        self.per_text = np.bincount(self._rows, minlength=len(texts))

    def holdings(self) -> pa.Table:
        """Return a ``row, term`` pair for each distinct term in each text."""
        pairs = _distinct_rows(pa.table({"row": self._rows, "code": self._codes}))
        rows, codes = pairs["row"], pairs["code"]
        term_tables = (
            pa.table({"row": rows, "term": forms.take(codes)})
            for forms in self._forms()
        )
        return _distinct_rows(pa.concat_tables(term_tables).drop_null())

    def counts(self, terms: pa.Array) -> np.ndarray:
        """Return the term frequency matrix, with one row per text and one column per term."""
        counts = np.zeros((len(self.per_text), len(terms)), np.int32)
        for forms in self._forms():
            term_indices = (
                pc.index_in(forms, terms).fill_null(-1).to_numpy()[self._codes]
            )
            matches = np.flatnonzero(term_indices >= 0)
            np.add.at(
                counts.ravel(),
                self._rows[matches] * len(terms) + term_indices[matches],
                np.int32(1),
            )
        return counts

    def style(self) -> np.ndarray:
        """Return style features in [0, 1] for each text.

        The features are the square root of each character class's byte ratio, followed by the
        ratio of distinct words to total words.
        """
        non_class_bytes = [
            [
                len(text.translate(None, char_class.encode()))
                for char_class in _STYLE_CLASSES
            ]
            for text in self._texts
        ]
        total_bytes = np.array([[len(text)] for text in self._texts])
        row_word_keys = np.sort(self._rows << 32 | self._codes)
        distinct_counts = np.bincount(
            row_word_keys[is_run_start(row_word_keys)] >> 32, minlength=len(total_bytes)
        )
        class_ratios = (total_bytes - non_class_bytes) / np.maximum(total_bytes, 1)
        return np.column_stack(
            [np.sqrt(class_ratios), distinct_counts / np.maximum(self.per_text, 1)]
        )

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words as terms, then their stems of each length (null if too short)."""
        yield pc.binary_join_element_wise(self._distinct, "", " ")
        word_lengths = pc.utf8_length(self._distinct)
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, stem_length)
            yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _distinct_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
