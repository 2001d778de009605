"""Build training batches from raw documents: ``python corpus_pipeline.py INPUT OUTPUT``.

INPUT contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's
full output and is checkpointed under its name in OUTPUT, so an interrupted run resumes after the last
completed stage. Each operator documents how it handles nulls, duplicate rows, empty tables and extra columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.llm import decontamination, near_duplicates, packing, repeats, toxicity
from tallyray.llm.jobs import read_corpus_table
from tallyray.llm.tokenizer import Tokenizer
from tallyray.runtime import build_session
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import table_path

# Prose passages of over 50 words typically exceed this length; stock phrases and menu lines do not.
MIN_PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled subset of ``docs`` and drop all documents classified as toxic."""
    return toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings, drop documents left empty, and recompute ``n_chars`` if present."""
    deduped = repeats.remove_repeats(docs, MIN_PASSAGE_BYTES)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their sequences to length buckets and batches."""
    return packing.pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, checkpointing each to Parquet, and return the packed sequences."""
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    output = OutputFolder.resumable(
        spark, output_dir, input_paths, (MIN_PASSAGE_BYTES, Tokenizer().version)
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.step(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("input", help="the folder of the tables")
    parser.add_argument("output", help="the folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.input, options.output).drop("token_ids").show()
