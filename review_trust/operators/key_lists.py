"""Semi and anti joins against a key list, using a Bloom filter to avoid shuffling non-matches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import spill

# Caps the broadcast size, in 64-bit words (one per row). Longer key lists produce more false
# positives, which pass the filter and reach the join.
FILTER_WORDS = 2**19


@dataclass(frozen=True)
class KeyList:
    """An arbitrarily large set of `values` for the column `key`, with its Bloom filter.

    Only rows that pass the filter are joined to the values. The join removes false positives,
    so results are exact. Null keys never match.
    """

    key: str
    values: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeyList":
        """Eagerly materialize the distinct non-null keys of `rows` and their Bloom filter."""
        values = spill(rows.select(key).dropna().distinct())
        word_index, mask = _bloom_word_and_mask(key)
        words = values.groupBy(*named(_filter_word=word_index)).agg(
            *named(_filter_bits=f"bit_or({mask})")
        )
        return cls(key, values, spill(words))

    def listed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the list."""
        candidates, _ = self._screen(rows)
        return lookup(candidates, self.values, [self.key], "left_semi").select(
            rows.columns
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the list.

        `rows` is read twice, so it should be a plain scan.
        """
        candidates, non_matches = self._screen(rows)
        return non_matches.unionByName(
            lookup(candidates, self.values, [self.key], "left_anti")
        )

    def _screen(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        if rows.select(self.key).dtypes != self.values.dtypes:
            # Skip the filter: keys of different types can be equal but hash differently.
            return rows, rows.limit(0)
        word_index, mask = _bloom_word_and_mask(self.key)
        may_match = F.expr(
            f"{word_index} = _filter_word AND (({mask}) & ~_filter_bits) = 0"
        )
        words = F.broadcast(self.words)
        return rows.join(words, may_match, "left_semi"), rows.join(
            words, may_match, "left_anti"
        )


def _bloom_word_and_mask(key: str) -> tuple[str, str]:
    """Build SQL for a key's word index and three mask bits, from separate parts of one hash."""
    *bit_hashes, word_hash = (
        f"shiftrightunsigned(xxhash64({key}), {n})" for n in (0, 6, 12, 18)
    )
    mask = " | ".join(f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes)
    return f"pmod({word_hash}, {FILTER_WORDS})", mask
