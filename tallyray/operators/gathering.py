"""Look up wide rows, such as images, by key without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyray.runtime import SMALL_TABLE_ROWS, materialize

# Bloom filter size cap. Below it, one 64-bit word per two keys gives a false positive rate of about 1 in 150.
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_BITS_PER_KEY = 2


def broadcast_or_bloom_join(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    broadcast_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Inner join on ``join_key``, broadcasting ``lookup_df`` if it has at most ``broadcast_rows`` rows.

    Otherwise, prefilter ``wide_df`` with :func:`split_by_bloom_filter` and use a shuffle join.
    """
    lookup_df = materialize(lookup_df)
    n_rows = lookup_df.count()
    if n_rows <= broadcast_rows:
        return wide_df.join(F.broadcast(lookup_df), join_key)
    return split_by_bloom_filter(wide_df, lookup_df, join_key, n_rows)[0].join(
        lookup_df, join_key
    )


def split_by_bloom_filter(
    wide_df: DataFrame, lookup_df: DataFrame, join_key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide_df`` into possible matches and definite non-matches.

    Uses a Bloom filter built from the keys of ``lookup_df`` and sized for ``n_keys`` keys.
    """
    word_index = F.pmod(
        F.xxhash64(join_key), F.lit(min(_MAX_BLOOM_WORDS, 1 + n_keys // 2))
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({bit}, `{join_key}`) & 63))"
            for bit in range(_BLOOM_BITS_PER_KEY)
        )
    )
    bloom = F.broadcast(
        lookup_df.groupBy(word_index.alias("word_no")).agg(
            F.bitwise_not(F.bit_or(mask)).alias("unset")
        )
    )
    might_contain = (word_index == bloom["word_no"]) & (
        mask.bitwiseAND(bloom["unset"]) == 0
    )
    return wide_df.join(bloom, might_contain, "left_semi"), wide_df.join(
        bloom, might_contain, "left_anti"
    )
