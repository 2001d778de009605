"""Finding benchmark items inside documents, in SQL functions alone.

Each window of a document that has as many words as some item gets a 64-bit SimHash of its shingles.
A multi-index over the items' fingerprints (Norouzi, Punjani and Fleet 2012) finds every item of that size
within a Hamming radius, and the exact weighted Jaccard similarity of their shingles decides.

There is a window for every word and item size. Nearly all of them hold too few of the benchmark's
shingles to pass the last step with any item, and those are not fingerprinted: the result is the same.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.llm.frames import (
    Materializer,
    left_join_results,
    prefiltered_join,
    broadcast_if_small,
    let,
    row_key,
    unique_column_name,
    text_or_empty,
    workspace,
)
from tallyray.operators.gathering import broadcast_or_bloom_join
from tallyray.runtime import materialize, union_all

_SIMHASH_BITS = 64
_ROUNDING_TOLERANCE = 1e-9
_MAX_BROADCAST_HASHES = 1_000_000


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item within ``radius`` bits of it if their similarity reaches ``threshold``.

    A verbatim item is 0 bits away. One right on the default threshold is about 10 bits away, and
    beyond the default radius once in 170 times. More ``blocks`` make the index smaller and less selective.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 2 <= self.blocks <= _SIMHASH_BITS
        ):
            raise ValueError(
                f"expected positive shingle_words, a threshold in (0, 1] and 2 to 64 blocks, not {self}"
            )
        if not 0 <= self.radius < 4 * self.blocks:
            raise ValueError(
                f"a radius of {self.radius} needs at least {self.radius // 4 + 1} blocks"
            )


def simhash(shingles: Column) -> Column:
    """64 bits, each set if it is set in the hashes of more than half the shingles. Repeats vote again."""

    def vote(hashes: Column) -> Column:
        def add(fingerprint: Column, bit: Column) -> Column:
            ones = F.aggregate(
                hashes, F.lit(0), lambda total, value: total + F.bit_get(value, bit)
            )
            return F.shiftleft(fingerprint, 1).bitwiseOR(
                (2 * ones > F.size(hashes)).cast("bigint")
            )

        return F.aggregate(
            F.sequence(F.lit(_SIMHASH_BITS - 1), F.lit(0)), F.lit(0).cast("bigint"), add
        )

    return let(F.transform(shingles, lambda shingle: F.xxhash64(shingle)), vote)


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, matching: MatchConfig, store: Materializer
) -> DataFrame:
    """Each window once with every ``item`` of its ``size`` whose ``fingerprint`` is a ``distance`` within the radius.

    Such a pair differs by at most ``radius // blocks`` bits in one of the blocks. The index lists an item
    under all those variants of each block, and a pair is taken at the first block that finds it.
    """
    edges = [
        _SIMHASH_BITS * block // matching.blocks for block in range(matching.blocks + 1)
    ]
    blocks = [range(*ends) for ends in zip(edges, edges[1:])]
    slack = matching.radius // matching.blocks

    def part(fingerprint: Column, bits: range) -> Column:
        return F.shiftrightunsigned(fingerprint, bits.start).bitwiseAND(
            (1 << len(bits)) - 1
        )

    def parts() -> Column:
        return F.posexplode(
            F.array(*(part(F.col("fingerprint"), bits) for bits in blocks))
        ).alias("block", "part")

    def flips(bits: range) -> str:
        chosen = (
            some
            for count in range(slack + 1)
            for some in combinations(range(len(bits)), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in some)}L' for some in chosen)})"

    variants = F.explode(
        F.expr(f"array({', '.join(map(flips, blocks))})[block]")
    ).alias("flip")
    listed = items.select("item", "size", "fingerprint", parts()).select("*", variants)
    index = store(
        listed.selectExpr(
            "size", "block", "part ^ flip as part", "item", "fingerprint as listed"
        )
    )
    differing = F.col("fingerprint").bitwiseXOR(F.col("listed"))
    first = [
        (F.col("block") <= at) | (F.bit_count(part(differing, bits)) > slack)
        for at, bits in enumerate(blocks)
    ]
    return (
        windows.select("*", parts())
        .join(
            broadcast_if_small(index, limit=_MAX_BROADCAST_HASHES),
            ["size", "block", "part"],
        )
        .filter(reduce(and_, first, F.bit_count(differing) <= matching.radius))
        .select(*windows.columns, "item", F.bit_count(differing).alias("distance"))
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    name: str = "matches",
) -> DataFrame:
    """Add the column ``name``: the items of ``benchmark`` (``item_id``, ``text``) in each text, by ascending id.

    A match has the ``item_id`` and, of its most similar and then earliest window, the ``similarity``,
    Hamming ``distance``, ``first_word`` from 0 and ``n_words``. Words are runs of letters and digits in any
    case. A text shorter than an item is one window, and an item shorter than a shingle is one shingle.
    Texts and items without words, null included, match nothing. Ids on both sides may be null or repeated.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as store:
        items = store(_fingerprint_items(benchmark, matching))
        wanted = store(_find_candidate_windows(texts, items, matching))
        windows = store(_fingerprint_windows(prefiltered_join(texts, wanted), matching))
        details = broadcast_if_small(
            items.drop("fingerprint", "size"), F.size("shingles")
        )
        pairs = join_within_hamming_radius(windows, items, matching, store).join(
            details, "item"
        )
        least = matching.threshold - _ROUNDING_TOLERANCE
        similar = pairs.withColumn("similarity", _weighted_jaccard()).filter(
            F.col("similarity") >= least
        )
        match = F.struct(
            "item_id",
            "similarity",
            "distance",
            "first_word",
            F.col("size").alias("n_words"),
        )
        best = F.min_by(
            match, F.struct(-F.col("similarity"), "first_word", "size", "distance")
        )
        per_item = similar.groupBy("key", "item_id").agg(best.alias("match"))
        found = materialize(
            per_item.groupBy("key").agg(
                F.sort_array(F.collect_list("match")).alias(name)
            )
        )
    return left_join_results(docs, found, row_key()).withColumn(
        name, F.coalesce(name, F.array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs`` in which ``with_benchmark_matches`` finds nothing."""
    matches = unique_column_name(docs, "matches")
    return (
        with_benchmark_matches(docs, benchmark, matching, matches)
        .filter(F.size(matches) == 0)
        .drop(matches)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _build_shingles(words: Column, width: Column) -> Column:
    def listed(bound: Column) -> Column:
        openers = F.slice(bound, 1, F.greatest(F.size(bound) - width + 1, F.lit(0)))
        return F.transform(
            openers, lambda _, at: F.concat_ws(" ", F.slice(bound, at + 1, width))
        )

    return let(words, listed)


def _fingerprint_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    worded = (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(matching.shingle_words))
    items = worded.select(
        F.xxhash64("item_id", "words").alias("item"),
        "item_id",
        F.size("words").alias("size"),
        F.sort_array(_build_shingles(F.col("words"), width)).alias("shingles"),
    )
    again = F.filter(
        "shingles", lambda shingle, at: F.get("shingles", at - 1) == shingle
    )
    return items.withColumns(
        {
            "fingerprint": simhash(F.col("shingles")),
            "recurring": F.array_distinct(again),
        }
    )


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Per ``key``, the ``windows`` with enough shingles of items of their size to reach the threshold."""
    width = F.least("size", F.lit(matching.shingle_words))
    known = items.select("size", F.explode("shingles").alias("shingle")).withColumn(
        "shingle", F.xxhash64("shingle")
    )
    widths = {
        matching.shingle_words,
        *(row[0] for row in items.select(width).distinct().collect()),
    }

    worded = texts.select("key", _extract_words().alias("words"))
    placed = worded.select(
        "key", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("place")
    )
    shingles = union_all(
        placed.filter(F.col("place") + n <= F.size("words")).select(
            "key",
            "place",
            F.size("words").alias("n_words"),
            F.xxhash64(
                F.concat_ws(
                    " ", *(F.get("words", F.col("place") + k) for k in range(n))
                )
            ).alias("shingle"),
        )
        for n in sorted(widths)
    )
    # Each known shingle votes for the windows that contain it.
    span = F.least("size", "n_words")
    starts = F.sequence(
        F.greatest(F.col("place") + width - span, F.lit(0)),
        F.least("place", F.col("n_words") - span),
    )
    needed = (
        matching.threshold
        / (1 + matching.threshold)
        * (F.col("size") + span - 2 * (width - 1))
        - _ROUNDING_TOLERANCE
    )
    return (
        broadcast_or_bloom_join(
            shingles, known.distinct(), "shingle", _MAX_BROADCAST_HASHES
        )
        .select("key", "n_words", "size", F.explode(starts).alias("first_word"))
        .groupBy("key", "n_words", "size", "first_word")
        .count()
        .filter(F.col("count") >= needed)
        .groupBy("key")
        .agg(F.collect_list(F.struct("size", "first_word")).alias("windows"))
    )


def _fingerprint_windows(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    def describe(words: Column, window: Column) -> Column:
        size, first = window["size"], window["first_word"]
        own = _build_shingles(
            F.slice(words, first + 1, size),
            F.least(size, F.lit(matching.shingle_words)),
        )
        return F.struct(size.alias("size"), first.alias("first_word"), own.alias("own"))

    described = let(
        _extract_words(),
        lambda words: F.transform("windows", lambda window: describe(words, window)),
    )
    return texts.select("key", F.inline(described)).withColumn(
        "fingerprint", simhash(F.col("own"))
    )


def _weighted_jaccard() -> Column:
    """Weighted Jaccard similarity of a window's ``own`` shingles and an item's, each weighing as often as it occurs."""

    def further(total: Column, shingle: Column) -> Column:
        counts = (
            F.size(side) - F.size(F.array_remove(side, shingle))
            for side in ("own", "shingles")
        )
        return total + F.greatest(F.least(*counts) - 1, F.lit(0))

    overlap = F.aggregate(
        "recurring", F.size(F.array_intersect("own", "shingles")), further
    )
    return let(
        overlap, lambda shared: shared / (F.size("own") + F.size("shingles") - shared)
    )
