"""Streaming jobs that update the X-ray tables as image files and training scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import IMAGE_SIZE
from tallyray.functions import logits
from tallyray.functions.labels import label_from_path, label_name
from tallyray.operators import classification_metrics as metrics
from tallyray.plans.xray_scoring import read_network
from tallyray.runtime import collect_small
from tallyray.sources.file_tree import with_content
from tallyray.sources.image_files import decode_images, is_loaded
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.upserts import UpsertTable
from tallyray.streaming.arrivals import (
    FILES_PER_BATCH,
    FileStreamSource,
    append_exactly_once,
    stream_aggregate_updates,
    stream_table,
)


def _read_file_stream(source: FileStreamSource) -> DataFrame:
    """Stream files repartitioned across all cores, since decoding costs far more than shuffling compressed files."""
    files = source.stream().repartition(
        source.output.spark.sparkContext.defaultParallelism, "file_id"
    )
    return (with_content(files, source.data_dir) if source.is_raw else files).select(
        "file_id", "file_path", "content"
    )


def stream_xray_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Decode files as they arrive in the class directories, and return the ingestion status of every file so far.

    Each file is appended exactly once to ``images``: to ``status=loaded`` with its grayscale pixels, to
    ``status=rejected`` with a reason, or to ``status=ignored`` if it isn't in a class directory.
    """
    has_label = F.col("label").isNotNull()
    source = FileStreamSource(
        OutputFolder(spark, output_dir), data_dir, "xray_files", files_per_batch
    )
    files = _read_file_stream(source).withColumn("label", label_from_path("file_path"))
    decoded = decode_images(
        files.withColumn("content", F.when(has_label, F.col("content"))),
        (IMAGE_SIZE, IMAGE_SIZE),
    )
    images = decoded.select(
        "file_id",
        "file_path",
        "label",
        "height",
        "width",
        "pixels",
        "pixel_sum",
        F.when(has_label, F.col("reason")).alias("reason"),
        F.when(has_label, F.col("status")).otherwise("ignored").alias("status"),
    )
    stored_images = append_exactly_once(images, source, "images", every)
    return stored_images.select("file_id", "label", "status", "pixel_sum")


def stream_xray_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Classify each incoming image file, in any directory, with the saved four-class network.

    Each file is appended exactly once to ``diagnoses``; unreadable ones go to ``status=rejected`` with a
    reason. The network is read from ``weights_dir``, which defaults to ``data_dir``.
    """
    network = read_network(spark, weights_dir or data_dir, "multiclass_cnn")
    source = FileStreamSource(
        OutputFolder(spark, output_dir), data_dir, "xray_files", files_per_batch
    )
    images = decode_images(
        _read_file_stream(source), (network.side, network.side), packed=True
    )
    scored = metrics.with_probabilities(network.score(images)).withColumn(
        "predicted", logits.argmax(F.col("logits"))
    )
    diagnoses = scored.select(
        "file_id",
        "file_path",
        "predicted",
        label_name("predicted").alias("predicted_name"),
        F.array_max("probabilities").alias("confidence"),
        "reason",
        "status",
    )
    stored_diagnoses = append_exactly_once(diagnoses, source, "diagnoses", every)
    return stored_diagnoses.filter(is_loaded()).drop("reason", "status")


def stream_training_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain accuracy per run, epoch and split in the ``accuracy`` table as scores arrive.

    There is no watermark: retried rows are deduplicated however late they arrive, and late rows still count.
    To keep the state small, it holds one bit per image instead of a key. Setting a bit is idempotent and,
    unlike ``dropDuplicates``, collapses large numbers of retries before the shuffle.
    """
    output = OutputFolder(spark, output_dir)
    key_cols = ["run_id", "epoch", "split"]
    scores = stream_table(spark, data_dir, "xray_scores", files_per_batch).filter(
        logits.is_valid_logits(F.col("logits"))
    )
    block_id = F.shiftright("image_id", 6).alias("block")
    bit_mask = F.expr("shiftleft(1L, int(image_id & 63))")
    bitmap_counts = (
        metrics.with_predictions(scores)
        .groupBy(*key_cols, block_id)
        .agg(
            F.bit_count(F.bit_or(bit_mask)).alias("n"),
            F.bit_count(
                F.bit_or(F.when(F.col("correct"), bit_mask).otherwise(0))
            ).alias("n_correct"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )

    def aggregate_accuracy(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key_cols).agg(
            F.sum("n").alias("n"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
            F.max("last_scored_at").alias("last_scored_at"),
        )

    blocks_table = UpsertTable(
        output.child("blocks"), bitmap_counts.schema, [*key_cols, "block"], order=["n"]
    )
    accuracy_table = UpsertTable(
        output.child("accuracy"),
        aggregate_accuracy(bitmap_counts).schema,
        key_cols,
        order=["n"],
    )

    def upsert_batch(updates: DataFrame) -> None:
        stored_blocks = blocks_table.upsert(updates, distinct_keys=True)
        affected_epochs = collect_small(
            stored_blocks.select("run_id", "epoch").distinct(), "run epochs in a batch"
        )
        # The files are sorted, so predicate pushdown on these literal filters skips the blocks of other runs and epochs.
        run_filter, epoch_filter = (
            F.col(name).isin({row[name] for row in affected_epochs})
            for name in ("run_id", "epoch")
        )
        accuracy_table.upsert(
            aggregate_accuracy(blocks_table.read().filter(run_filter & epoch_filter)),
            distinct_keys=True,
        )

    stream_aggregate_updates(bitmap_counts, upsert_batch, output, every)
    return accuracy_table.read()
