"""Jobs that run each text operator with its default settings over a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.llm import (
    chat,
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    toxicity,
)
from tallyray.llm.frames import text_or_empty
from tallyray.llm.token_counts import TokenLedger, count_tokens
from tallyray.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer
from tallyray.sources import storage
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import has_table, table_path

# Spark's minimum file split size. Small tables get too few partitions to use every core.
_BYTES_PER_SPLIT = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it spans multiple splits but too few to use every core."""
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if 1 < storage.size(spark, path) / _BYTES_PER_SPLIT < parallelism
        else df
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row belongs to ``fold``, using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, excluding ``held_out`` documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.fit_language_model(docs.filter("not held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Tokenize all documents and assign their sequences to length buckets and batches, minimizing padding."""
    return packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer(vocabulary)
    )


def report_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = repeats.MIN_REPEAT_BYTES
) -> DataFrame:
    """Report the byte spans of long repeated substrings in each document, with a SHA-256 of the remaining bytes."""
    docs = repeats.with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    )
    spans = F.col("repeated_spans")
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(text_or_empty(), spans), 256).alias(
            "kept_sha256"
        ),
        spans,
    )


def format_chats(
    spark: SparkSession, data_dir: str, vocabulary: str = DEFAULT_VOCABULARY
) -> DataFrame:
    """Convert all conversations into token-budgeted training windows with loss masks."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), Tokenizer(vocabulary)
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching licence (null if none) and all detected licences."""
    docs = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    best_match = F.get("licenses", 0)
    return docs.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document quality based on internal repetition and the text left after per-source boilerplate removal."""
    docs = quality.apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *quality.STATISTICS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "depleted"
    )


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    vocabularies: Sequence[str] = (DEFAULT_VOCABULARY,),
) -> DataFrame:
    """Apply a batch of changes to the token totals stored in ``output_dir`` and return the updated totals.

    The ``documents`` table holds upserts, and the optional ``deletions`` table lists ``doc_id`` values to delete.
    Updates are idempotent per ``batch_id``, which defaults to the fully qualified ``data_dir`` path.
    """
    ledger = TokenLedger(OutputFolder(spark, output_dir))
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        list(map(Tokenizer, vocabularies)),
    )
    deletions = (
        read_corpus_table(spark, data_dir, "deletions")
        if has_table(spark, data_dir, "deletions")
        else None
    )
    ledger.commit(
        str(batch_id or storage.qualify_path(spark, data_dir)), counts, deletions
    )
    return ledger.totals()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matched items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated_docs = decontamination.with_benchmark_matches(docs, benchmark)
    return annotated_docs.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the labels of ``held_out`` documents from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs, labels.filter(~in_fold(0, 5)))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )
