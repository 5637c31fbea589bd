"""Prefilter a large table by a small set of keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tieout.distributed.scratch import materialize, temporary_table

# Caps the size of the broadcast table. Above roughly ten million keys, most rows pass the filter.
_BITMAP_WORDS = 2**19
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter over the values of ``columns`` in ``keys``, stored as a broadcast table.

    Splits a table into ``candidates`` and ``others``. Rows with equal keys land on the same side,
    and matching is null-safe. False positives are possible, so an exact match must follow.
    The filter is valid until ``scope`` closes or, without a scope, until the application exits.
    """

    def __init__(
        self, keys: DataFrame, columns: Sequence[str], scope: ExitStack | None = None
    ) -> None:
        # Cast first, because equal values of different types can hash differently.
        digest = xxhash64(
            *(col(name).try_cast(keys.schema[name].dataType) for name in columns)
        )
        positions = (
            shiftright(digest, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = shiftright(digest, 32).bitwiseAND(_BITMAP_WORDS - 1)
        bitmap = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        if scope is None:
            bitmap = materialize(bitmap, "key-filter")
        else:
            bitmap = scope.enter_context(temporary_table(bitmap, "key-filter"))
        self._words = broadcast(bitmap)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return df.join(self._words, self._matches(), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-candidate rows, which are guaranteed not to match any key."""
        return df.join(self._words, self._matches(), "left_anti")

    def _matches(self) -> Column:
        is_set = col("_bits").bitwiseAND(self._mask) == self._mask
        return (col("_word") == self._word) & is_set
