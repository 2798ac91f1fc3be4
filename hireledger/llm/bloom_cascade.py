"""Bloom filter cascade for exact set membership as a column expression, over a known universe of keys.

The first filter stores the member keys. The second stores the non-members in the universe that match the first
(its false positives), the third stores the members that match the second, and so on until a filter has no false
positives (Larisch et al. 2017). A key is a member if it matches an odd number of filters before its first miss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.storage.scratch import stage_and_count

MAX_FILTER_BYTES = 2**25


class FilterTooLargeError(ValueError):
    """Raised when a filter would exceed `MAX_FILTER_BYTES`, making it too large to send to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter stored in 64-bit `words`, using `hashes` hash functions salted with the cascade `level`."""

    level: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, level: int, bits_per_key: int
    ) -> "BloomFilter":
        """Build a filter for `num_keys` keys. Executors set the bits, and only the aggregated words are collected."""
        num_words = num_keys * bits_per_key // 64 + 1
        if 8 * num_words > MAX_FILTER_BYTES:
            raise FilterTooLargeError(
                f"{num_keys} keys need a filter of over {MAX_FILTER_BYTES} bytes; divide the list"
            )
        num_hashes = max(1, bits_per_key // 2)
        exploded_df = keys_df.withColumn(
            "number", F.explode(F.lit(list(range(num_hashes))))
        )
        bits_df = exploded_df.select(
            _bit_index(F.col("key"), level, F.col("number"), num_words).alias("bit")
        )
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))")
        )
        words_by_index = dict(words_df.collect())
        return cls(
            level,
            num_hashes,
            tuple(words_by_index.get(index, 0) for index in range(num_words)),
        )

    def passes(self, key: Column) -> Column:
        # A single literal that Spark constant-folds into an array is much cheaper to plan than one literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(number: Column) -> Column:
            bit_index = _bit_index(key, self.level, number, len(self.words))
            return (
                F.getbit(
                    words[F.shiftright(bit_index, 6)], (bit_index % 64).cast("int")
                )
                == 1
            )

        return F.forall(F.lit(list(range(self.hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters where the first stores the members and each later one stores its predecessor's false positives."""

    filters: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, bits_per_key: int = 24
    ) -> "BloomCascade":
        """Build a cascade that is exact for every `key` in `members_df` and `universe_df`. Null keys are ignored.

        The universe is scanned once, and only the few distinct keys that match the first filter are
        shuffled. With the default `bits_per_key`, that filter's false positive rate is about 1 in 70,000.
        """
        level_keys_df, num_keys = stage_and_count(
            members_df.select("key").dropna().distinct()
        )
        filters = []
        probe_keys_df = universe_df.select("key").dropna()
        while num_keys:
            filters.append(
                BloomFilter.of(level_keys_df, num_keys, len(filters), bits_per_key)
            )
            false_positives_df = probe_keys_df.filter(filters[-1].passes(F.col("key")))
            if len(filters) == 1:
                false_positives_df = _subtract_keys(false_positives_df, level_keys_df)
            probe_keys_df = level_keys_df
            level_keys_df, num_keys = stage_and_count(false_positives_df)
        return cls(tuple(filters))

    def contains(self, key: Column) -> Column:
        """Test `key` for membership, returning false for null. Keys outside the universe may rarely be false positives."""
        is_member = F.lit(False)
        for bloom_filter in reversed(self.filters):
            is_member = bloom_filter.passes(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_index(key: Column, level: int, number: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), number), F.lit(64 * words))


def _subtract_keys(keys_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the distinct keys not in `excluded_df`. Unlike an anti join, this combines hot keys before the shuffle."""
    flagged_df = keys_df.withColumn("wanted", F.lit(True)).union(
        excluded_df.withColumn("wanted", F.lit(False))
    )
    return (
        flagged_df.groupBy("key")
        .agg(F.every("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )
