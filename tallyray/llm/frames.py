"""DataFrame helpers shared by the text operators: row keys, intermediate tables and size-checked broadcasts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.operators.gathering import split_by_bloom_filter
from tallyray.runtime import SMALL_TABLE_ROWS, configured, new_scratch_path
from tallyray.sources import storage

Materializer = Callable[[DataFrame], DataFrame]

# Applied while checkpointing a step: free its shuffle files when it ends, and send text to Python in small batches.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the ``text`` column."""
    return F.unhex(F.md5(text_or_empty()))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    It distinguishes documents with null or duplicate ids, and identical texts with different ids.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add fields of ``struct`` as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def prefiltered_join(
    texts: DataFrame, lookup_df: DataFrame, join_key: str = "key"
) -> DataFrame:
    """Inner join ``texts`` to a materialized table that grows with the corpus.

    A Bloom filter drops unmatched texts before the shuffle.
    """
    return split_by_bloom_filter(texts, lookup_df, join_key, lookup_df.count())[0].join(
        lookup_df, join_key
    )


def left_join_results(
    docs: DataFrame, results: DataFrame, join_key: Column
) -> DataFrame:
    """Left join the materialized ``results`` (at most one row per ``key``), replacing columns of the same name.

    Unmatched documents get nulls, and a Bloom filter lets them skip the shuffle.
    """
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, join_key).drop(*results.drop("key").columns)
    results = results.withColumnRenamed("key", key_col)
    candidate_df, unmatched_df = split_by_bloom_filter(
        keyed_df, results, key_col, results.count()
    )
    return (
        candidate_df.join(results, key_col, "left")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .drop(key_col)
    )


def broadcast_if_small(
    df: DataFrame, row_size: Column | None = None, limit: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Mark a materialized table for broadcast if its row count, or total ``row_size`` if given, is at most ``limit``."""
    total = df.count() if row_size is None else df.agg(F.sum(row_size)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to Parquet in the shared scratch directory and reads it back.

    Checkpoints survive executor loss, so their upstream shuffle files are freed immediately. They are
    deleted when the block exits, so any DataFrame used afterwards must be materialized first.
    """
    paths = []

    def checkpoint(df: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(spark, "step"))
        with configured(spark, _STEP_SETTINGS):
            df.write.parquet(paths[-1], compression="zstd")
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield checkpoint
    finally:
        for path in paths:
            storage.remove(spark, path)
