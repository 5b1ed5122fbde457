"""Test approximate key membership without shuffling the rows being tested.

This is a blocked Bloom filter in which all the bits of a key lie in one 64-bit word (see Putze et
al., WEA 2007), so that a membership test takes a single broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64, zeroifnull

from feeledger.sources.scratch import materialize

# Caps the broadcast size regardless of key count. More keys only raise the false positive rate.
_MOST_WORDS = 1 << 20
_HASH_BIT_OFFSETS = (32, 38, 44, 50)

_WORD = "_sieve_word"
_BITS = "_sieve_bits"
_HASH = "_sieve_hash"


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys with occasional false positives but no false negatives."""

    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Eagerly build a filter using all columns as the key. Duplicates and nulls are allowed."""
        hashes = keys.select(xxhash64(*keys.columns).alias(_HASH))
        words = hashes.groupBy(_word_index().alias(_WORD)).agg(
            bit_or(_bit_mask()).alias(_BITS)
        )
        return cls(materialize(words))

    def flag(
        self, rows: DataFrame, key: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Flag rows whose ``key`` may be in the set. Key types must match those of the filter."""
        hashed = rows.withColumn(_HASH, xxhash64(*key))
        joined = hashed.join(broadcast(self.words), _word_index() == col(_WORD), "left")
        has_all_bits = zeroifnull(_BITS).bitwiseAND(_bit_mask()) == _bit_mask()
        return joined.withColumn(name, has_all_bits).drop(_WORD, _BITS, _HASH)


def _word_index() -> Column:
    return col(_HASH).bitwiseAND(_MOST_WORDS - 1)


def _bit_mask() -> Column:
    bits = (
        expr(f"shiftleft(1L, int(shiftright({_HASH}, {offset}) & 63))")
        for offset in _HASH_BIT_OFFSETS
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
