"""Spark expressions for tokenization, word shingles and SimHash."""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    translate,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def shingle_starts(words: str, width: int) -> Column:
    """Return the 0-based start of each ``width``-word shingle, or [0] if there are fewer words."""
    return sequence(lit(0), greatest(size(words) - width, lit(0)))


def shingle_words(words: str, start: Column, width: int) -> list[Column]:
    """Return the ``width`` words beginning at ``start``, padded with nulls past the end."""
    return [get(words, start + offset) for offset in range(width)]


class PackedBitCounter:
    """Counts how often each of 64 bits is set in up to ``max_hashes`` hashes, using a few sums.

    Several counters are packed into one long. Each reserves two bits: a carry bit that signals a
    majority and a guard bit that prevents overflow. Counts for a range of hashes are differences
    of prefix sums.
    """

    def __init__(self, max_hashes: int = (1 << 30) - 1) -> None:
        self._bits = 16 if max_hashes < 1 << 14 else 32
        self._ones = sum(1 << offset for offset in range(0, 64, self._bits))
        self.names = [f"votes_{shift}" for shift in range(self._bits)]

    def ballots(self, hash_column: Column | str) -> dict[str, Column]:
        """Return one hash's contribution to each packed sum, keyed by column name."""
        return {
            name: shiftrightunsigned(hash_column, shift).bitwiseAND(self._ones)
            for shift, name in enumerate(self.names)
        }

    def majority(self, sums: Sequence[Column], n_hashes: Column) -> Column:
        """Return the SimHash: a long with the bits set in more than half of ``n_hashes`` hashes."""
        carry_bit = self._bits - 2
        bias = (
            (1 << carry_bit) - 1 - shiftright(n_hashes.cast("long"), 1)
        ) * self._ones
        majority_bits = (
            shiftleft(shiftright(total + bias, carry_bit).bitwiseAND(self._ones), shift)
            for shift, total in enumerate(sums)
        )
        return reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits)
