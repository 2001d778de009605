"""Exact-size train/test splits that do not shuffle the input rows.

Rows are ranked by a hash digest of the seed and their key, and the lowest-ranked fraction is the training
set. This requires only the boundary digest, which is found by counting digests per prefix and
refining the bucket that contains it. Digests are uniformly distributed, so the first scan can target
the expected range: one scan resolves fifty million rows, and two scans ten trillion. The split is then a
per-row comparison that any later scan can evaluate independently.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.domain import MAIN_SEED
from tallyray.functions.hashing import digest

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2

_DIGEST_LENGTH = 32
_DIGEST_UPPER_BOUND = "g"


def is_train() -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col("split") == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col("split") == TEST


def fit_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = MAIN_SEED,
    test_share: float = TEST_FRACTION,
) -> Column:
    """Return an expression assigning exactly ``floor((1 - test_share) * n)`` rows to train.

    ``keys`` must uniquely identify a row.
    """
    return _assign_split(
        digest(seed, *keys),
        F.lit(find_split_boundaries(df, keys, [seed], test_share)[seed]),
    )


def with_repeated_splits(
    df: DataFrame,
    keys: Sequence[str],
    seeds: Sequence[int],
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Repeat each row once per ``seed``, with the ``split`` that :func:`fit_split` assigns for that seed."""
    boundaries = find_split_boundaries(df, keys, seeds, test_share)
    seed_boundaries = F.explode(
        F.map_from_arrays(F.lit(list(boundaries)), F.lit(list(boundaries.values())))
    )
    exploded_df = df.select(seed_boundaries.alias("seed", "boundary"), "*")
    return exploded_df.withColumn(
        "split", _assign_split(digest(F.col("seed"), *keys), F.col("boundary"))
    ).drop("boundary")


def _assign_split(row_digest: Column, boundary: Column) -> Column:
    return F.when(row_digest < boundary, TRAIN).otherwise(TEST)


class _DigestProbe(NamedTuple):
    """Histogram parameters for the digests that start with ``prefix``.

    Digests with a prefix from ``first`` to ``last`` are bucketed by ``fine`` leading digits, the rest by fewer.
    """

    seed: int
    prefix: str
    first: str
    last: str
    fine: int


def find_split_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    seeds: Sequence[int],
    test_share: float = TEST_FRACTION,
    digits: int = 4,
) -> dict[int, str]:
    """Find the smallest test digest for each seed. Each scan collects a few times ``16 ** digits`` counts per seed."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    n = df.count()
    n_train = math.floor(n * (1 - Fraction(str(test_share))))
    if n_train == n:
        return dict.fromkeys(seeds, _DIGEST_UPPER_BOUND)
    probes = [_build_initial_probe(seed, n, n_train / n, digits) for seed in seeds]
    boundaries = dict.fromkeys(seeds, "")
    rows_to_skip = dict.fromkeys(seeds, n_train)
    while probes:
        counts = _count_digests(df, keys, probes)
        completed_probes = probes
        probes = []
        for seed, *_ in completed_probes:
            for prefix, bucket_size in counts[seed]:
                if rows_to_skip[seed] < bucket_size:
                    break
                rows_to_skip[seed] -= bucket_size
            boundaries[seed] = prefix
            if len(prefix) < _DIGEST_LENGTH:
                next_length = (
                    _DIGEST_LENGTH
                    if bucket_size <= 16**digits
                    else len(prefix) + digits
                )
                probes.append(_DigestProbe(seed, prefix, prefix, prefix, next_length))
    return boundaries


def _build_initial_probe(
    seed: int, n: int, train_fraction: float, digits: int
) -> _DigestProbe:
    """Build a probe within four standard errors of the expected boundary. A miss costs one extra scan."""
    margin = 2 / math.sqrt(n)
    length = min(digits, max(1, math.ceil(-math.log(margin, 16))))
    first, last = (
        min(16**length - 1, max(0, int(bound * 16**length)))
        for bound in (train_fraction - margin, train_fraction + margin)
    )
    use_full_digest = n * (last - first + 1) <= 16 ** (length + digits)
    return _DigestProbe(
        seed,
        "",
        f"{first:0{length}x}",
        f"{last:0{length}x}",
        _DIGEST_LENGTH if use_full_digest else length + digits - 1,
    )


def _count_digests(
    df: DataFrame, keys: Sequence[str], probes: Sequence[_DigestProbe]
) -> dict[int, list[tuple[str, int]]]:
    """Compute each seed's ``(prefix, count)`` pairs in a single scan, sorted by prefix."""
    probe_columns = F.inline(
        F.array(*(F.struct(*map(F.lit, probe)) for probe in probes))
    ).alias(*_DigestProbe._fields)
    coarse_prefix = F.left("digest", F.length("first"))
    bucket = F.when(
        coarse_prefix.between(F.col("first"), F.col("last")), F.left("digest", "fine")
    ).otherwise(coarse_prefix)
    rows = (
        df.select(probe_columns, *keys)
        .withColumn("digest", digest(F.col("seed"), *keys))
        .filter((F.col("prefix") == "") | F.startswith("digest", "prefix"))
        .groupBy("seed", bucket)
        .count()
        .collect()
    )
    return {
        probe.seed: sorted(row[1:] for row in rows if row[0] == probe.seed)
        for probe in probes
    }
