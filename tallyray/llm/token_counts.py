"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.llm.batches import arrow_struct_column
from tallyray.llm.frames import broadcast_if_small, text_or_empty, workspace
from tallyray.llm.tokenizer import ENCODE_BATCH_BYTES, Tokenizer
from tallyray.runtime import union_all
from tallyray.sources.outputs import OutputFolder

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_bytes bigint, n_tokens bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens for each input row and tokenizer version.

    Returns ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURE_COLUMNS``. A null text has zero tokens.
    """
    tokenizers_by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def count_batch_tokens(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            tokenizer.encode(batch["text"]).value_lengths()
            for tokenizer in tokenizers_by_version.values()
        ]

    schema = ", ".join(f"n{i} bigint" for i in range(len(tokenizers_by_version)))
    counts = arrow_struct_column(
        count_batch_tokens, schema, ENCODE_BATCH_BYTES, text=text_or_empty()
    )
    n_bytes = F.octet_length(text_or_empty()).alias("n_bytes")
    with_counts = docs.select(
        "doc_id", "source", "lang", n_bytes, counts.alias("counts")
    )
    version_counts = [
        F.struct(
            F.lit(version).alias("tokenizer"), F.col(f"counts.n{i}").alias("n_tokens")
        )
        for i, version in enumerate(tokenizers_by_version)
    ]
    exploded = with_counts.select(
        "*", F.lit(1).alias("n_documents"), F.inline(F.array(*version_counts))
    )
    return exploded.select(
        F.col("doc_id").cast("bigint"),
        *GROUP_COLUMNS,
        *(F.col(name).cast("bigint") for name in MEASURE_COLUMNS),
    )


class TokenLedger:
    """Running token totals persisted in a folder. Concurrent writers are not supported.

    Each batch writes its delta entries, then the updated totals. The second write is the commit point:
    a batch that fails before it has no effect, and replaying a committed batch is a no-op.
    Deletes and updates retract the counts recorded in earlier entries, so old texts are never reread.
    """

    def __init__(self, folder: OutputFolder):
        self._spark = folder.spark
        self._entries = folder.child("entries")
        self._totals = folder.child("totals")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        Each ``doc_id`` in ``deletes`` is removed from the totals of all tokenizers; unknown ids are ignored.
        Then ``counts``, from ``count_tokens``, is upserted by ``doc_id`` and tokenizer, even if the source or
        language has changed. Rows that share an id within a batch are all counted and are later replaced
        together. Null is treated as a regular id, source or language value.
        """
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        commits = self._commits()
        if any(commit_name.endswith(batch_hash) for commit_name in commits):
            return False
        commit_name = f"{len(commits) + 1:09d}-{batch_hash}"
        with workspace(self._spark) as materialize_temp:
            empty_entries = self._spark.createDataFrame([], _ENTRIES_SCHEMA)
            upserts = (
                empty_entries
                if counts is None
                else materialize_temp(counts.select(*empty_entries.columns))
            )
            changed_keys = upserts.select(
                _null_safe_doc_key(), F.col("tokenizer").alias("only")
            )
            if deletes is not None:
                changed_keys = changed_keys.unionByName(
                    deletes.select(_null_safe_doc_key()), allowMissingColumns=True
                )
            join_condition = (_null_safe_doc_key() == F.col("id")) & (
                F.isnull("only") | (F.col("only") == F.col("tokenizer"))
            )
            stale_entries = self._read(commits).join(
                broadcast_if_small(materialize_temp(changed_keys.distinct())),
                join_condition,
                "left_semi",
            )
            retractions = stale_entries.withColumns(
                {measure: -F.col(measure) for measure in MEASURE_COLUMNS}
            )
            entries = self._entries.write(
                commit_name,
                _sum_deltas([upserts, retractions], "doc_id", *GROUP_COLUMNS),
            )
        self._totals.write(
            commit_name,
            _sum_deltas([self.totals(), entries.drop("doc_id")], *GROUP_COLUMNS),
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``MEASURE_COLUMNS`` by ``GROUP_COLUMNS`` as of the latest commit, omitting groups with no documents."""
        commits = self._commits()
        return (
            self._totals.read(commits[-1])
            if commits
            else self._spark.createDataFrame([], _TOTALS_SCHEMA)
        )

    def documents(self) -> DataFrame:
        """Return the current contribution of each ``doc_id`` to the totals."""
        return _sum_deltas([self._read(self._commits())], "doc_id", *GROUP_COLUMNS)

    def _commits(self) -> list[str]:
        return [name for name in self._totals.names() if self._totals.is_finished(name)]

    def _read(self, commits: Sequence[str]) -> DataFrame:
        return (
            self._entries.read(*commits)
            if commits
            else self._spark.createDataFrame([], _ENTRIES_SCHEMA)
        )


def _null_safe_doc_key() -> Column:
    """Wrap ``doc_id`` in a struct for use as a null-safe join key."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("id")


def _sum_deltas(deltas: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Sum signed deltas by ``keys``, dropping groups whose measures all net to zero."""
    sums = (
        union_all(deltas)
        .groupBy(*keys)
        .agg(*(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS))
    )
    return sums.filter(" or ".join(f"{measure} != 0" for measure in MEASURE_COLUMNS))
