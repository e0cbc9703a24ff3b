"""A blocked Bloom filter that is built and probed with DataFrame operations.

Each key hashes to one block of eight 64-bit words (a cache line) and sets one bit in each word
(Putze, Sanders and Singler, 2007), so a probe is a single lookup in a broadcast table of blocks.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.llm.columns import temp_column_name
from cabinreel.runtime.lineage import written_copy

BITS_PER_KEY = 12
MAX_FILTER_BYTES = 128 * 2**20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter over `keys`, a materialized single-column DataFrame.

    The default false positive rate is about 0.5%. The filter size is capped at `most_bytes`, which
    by default fits 90 million keys; beyond that, the false positive rate rises. There are no
    false negatives.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: float = BITS_PER_KEY,
        most_bytes: int = MAX_FILTER_BYTES,
    ):
        size_bytes = min(keys.count() * bits_per_key / 8, most_bytes)
        self.blocks = max(ceil(size_bytes / _BLOCK_BYTES), 1)
        words = F.struct(
            *(
                F.bit_or(mask).alias(f"w{n}")
                for n, mask in enumerate(_key_bitmasks(keys[0]))
            )
        )
        self._table = written_copy(
            keys.groupBy(self._block(keys[0]).alias("block")).agg(words.alias("words"))
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add `output_col`: false if the key is null or definitely absent, and true otherwise."""
        block_col = temp_column_name()
        words_col = temp_column_name()
        might_contain = F.col(key_col).isNotNull() & F.col(words_col).isNotNull()
        for n, mask in enumerate(_key_bitmasks(F.col(key_col))):
            might_contain &= F.col(words_col)[f"w{n}"].bitwiseAND(mask) != 0
        blocks_df = F.broadcast(self._table.toDF(block_col, words_col))
        return (
            df.join(blocks_df, self._block(F.col(key_col)) == F.col(block_col), "left")
            .withColumn(output_col, might_contain)
            .drop(block_col, words_col)
        )

    def _block(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(0)), self.blocks)


def _key_bitmasks(key: Column) -> list[Column]:
    """Return a single-bit mask per block word, each selected by six bits of the key's hash."""
    bit_positions = (
        F.shiftright(F.xxhash64(key), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    ]
