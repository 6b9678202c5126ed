"""Filter a large table by key without shuffling the rows that do not match."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.sizes import is_broadcastable
from cohortkit.sources.workspace import materialize

_MIN_FILTER_WORDS = 1 << 10
_MAX_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Return a Bloom filter predicate on the key columns that matches every key in ``keys_df``.

    The filter uses eight bytes per key, capped at 16 MB. Beyond that, additional keys only
    increase the false positive rate.
    """
    num_words = min(max(keys_df.count(), _MIN_FILTER_WORDS), _MAX_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"int(({hash_sql} >>> 32) % {num_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >>> {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    word_masks = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    filter_df = create_literal_df(keys_df.sparkSession, [(words,)], "words array<long>")
    return F.get(filter_df.scalar(), word_index).bitwiseAND(bit_mask) == bit_mask


class KeySet:
    """A set of single- or multi-column keys for null-safe semi joins and anti joins.

    Small key sets are broadcast. For larger ones, a Bloom filter applied at the scan passes only
    candidate rows to an exact join. ``keys_df`` is read several times, so it should be
    materialized.
    """

    def __init__(self, keys_df: DataFrame):
        self.columns = keys_df.columns
        can_broadcast = is_broadcastable(keys_df)
        self._might_match = None if can_broadcast else build_bloom_filter(keys_df)
        hinted_df = (
            keys_df.hint("broadcast")
            if can_broadcast
            else keys_df.distinct().hint("merge")
        )
        self._side = hinted_df.toDF(*(f"other_{name}" for name in self.columns))

    @classmethod
    def of(cls, df: DataFrame, columns: list[str]) -> "KeySet":
        """Build a key set from the distinct values of ``columns``, reading ``df`` only once."""
        return cls(materialize(df.select(columns).distinct()))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        left_keys = ", ".join(self.columns)
        right_keys = ", ".join(self._side.columns)
        # Put the hash first because it sorts much faster than strings with a common prefix.
        conditions = [
            f"hash({left_keys}) = hash({right_keys})",
            *(f"{k} <=> other_{k}" for k in self.columns),
        ]
        return df.join(self._side, F.expr(" AND ".join(conditions)), how)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        candidates_df = df if self._might_match is None else df.where(self._might_match)
        return self._join(candidates_df, "left_semi")

    def other(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        if self._might_match is None:
            return self._join(df, "left_anti")
        false_positives_df = self._join(df.where(self._might_match), "left_anti")
        return df.where(~self._might_match).unionByName(false_positives_df)
