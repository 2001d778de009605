"""Near-duplicate clustering using LSH over DartMinHash signatures, with exact verification of every edge.

Exact duplicates collapse into one node. Nodes that match on a signature band share a bucket. To avoid an
all-pairs comparison, a bucket's members are first compared with one representative (``hub``). Only those that
end up outside the representative's cluster are then compared with members of other clusters.

An oversized bucket would leave too many unmatched members, for example when many documents share only one
passage. Its members are rebucketed by their rarest shingles instead (the prefix and positional filters of
Xiao et al. 2008), which separates dissimilar texts and guarantees that every similar pair still shares a bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyray.llm.batches import arrow_struct_column, group_into_lists
from tallyray.llm.components import (
    connected_components,
    contract_edges,
    distinct_pairs,
    relabel,
)
from tallyray.llm.darts import (
    band_hashes,
    dart_minhash_signatures,
    weighted_jaccard,
    weighted_shingles,
)
from tallyray.llm.frames import (
    Materializer,
    broadcast_if_small,
    text_digest,
    unique_column_name,
    text_or_empty,
    workspace,
)
from tallyray.operators.gathering import broadcast_or_bloom_join, split_by_bloom_filter
from tallyray.runtime import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the count-weighted Jaccard similarity of their word shingles is at least ``threshold``.
    The LSH false negative probability is at most ``(1 - threshold ** band_size) ** bands``, or 3 in a million
    by default. ``crowd`` is the bucket size above which members are rebucketed, which does not reduce recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    crowd: int = 16

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.crowd) < 1
        ):
            raise ValueError(
                f"expected a threshold in (0, 1] and positive counts, not {self}"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``class_size`` for each row of ``docs``.

    Matching ignores case and whitespace differences. A text shorter than one shingle matches only texts with
    the same words, so null, empty and blank texts form one cluster. Duplicate rows and rows with null or
    duplicate ids are clustered by their text. ``class_id`` is null only if every id in the cluster is null.
    """
    return _build_clusters(docs, config).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row with the smallest id per ``cluster_near_duplicates`` cluster."""
    join_key = unique_column_name(docs, "key")
    clustered = (
        _build_clusters(docs, config)
        .filter("class_size > 1")
        .withColumn(join_key, F.struct("doc_id", "node"))
    )
    keys_to_drop = clustered.filter(
        F.col(join_key) != F.struct("first.doc_id", "first.node")
    ).select(join_key)
    keyed_docs = docs.withColumn(
        join_key, F.struct("doc_id", text_digest().alias("node"))
    )
    candidates, unique_docs = split_by_bloom_filter(
        keyed_docs, clustered, join_key, clustered.count()
    )
    return (
        candidates.dropDuplicates([join_key])
        .join(keys_to_drop, join_key, "left_anti")
        .unionByName(unique_docs)
        .drop(join_key)
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", text_digest().alias("node"), text_or_empty().alias("text")
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(_compute_lsh_buckets(texts, config))
        collisions = store(_find_bucket_collisions(sketches))
        candidate_nodes = broadcast_if_small(
            store(
                collisions.groupBy("node").agg(
                    (F.max("n") > config.crowd).alias("crowded")
                )
            )
        )
        candidate_texts = store(
            broadcast_or_bloom_join(
                texts.drop("doc_id"), candidate_nodes, "node"
            ).dropDuplicates(["node"])
        )
        rebucketed = _rare_shingle_buckets(
            candidate_texts.filter("crowded"), config, store
        )
        entries = store(
            _with_bucket_representatives(
                store(
                    _small_bucket_entries(
                        collisions, candidate_nodes, config
                    ).unionByName(rebucketed)
                )
            )
        )

        representative_pairs = store(
            distinct_pairs(entries.filter("fits_hub"), "node", "hub")
        )
        components = connected_components(
            store(_verify_pairs(representative_pairs, candidate_texts, config)), store
        )
        remaining_pairs = store(
            _cross_cluster_pairs(entries, components, store).join(
                representative_pairs, ["a", "b"], "left_anti"
            )
        )
        merged_components = connected_components(
            store(
                contract_edges(
                    _verify_pairs(remaining_pairs, candidate_texts, config), components
                )
            ),
            store,
        )

        assignments = sketches.select("doc_id", "node", F.col("node").alias("root"))
        assignments = store(
            relabel(relabel(assignments, "root", components), "root", merged_components)
        )
        canonical_doc = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "node")
        )
        clusters = assignments.groupBy("root").agg(
            canonical_doc.alias("first"), F.count("*").alias("class_size")
        )
        return materialize(assignments.join(store(clusters), "root").drop("root"))


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles = weighted_shingles(batch["text"], config.shingle_words)
        hashes = band_hashes(
            dart_minhash_signatures(shingles, config.bands * config.band_size),
            config.bands,
        )
        return [group_into_lists(hashes.ravel(), np.full(len(batch), config.bands))]

    sketch = arrow_struct_column(
        compute_buckets, "buckets array<bigint>", text=F.col("text")
    )
    return texts.select("doc_id", "node", sketch["buckets"].alias("buckets"))


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket size ``n`` for buckets with more than one node."""
    members = sketches.dropDuplicates(["node"]).select(
        "node", F.explode("buckets").alias("bucket")
    )
    return members.join(_count_shared_buckets(members), "bucket")


def _count_shared_buckets(members: DataFrame) -> DataFrame:
    """Count the members of each bucket that has more than one.

    The counts are materialized so that Spark can split skewed buckets when they are joined back.
    """
    return materialize(
        members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )


def _small_bucket_entries(
    collisions: DataFrame, candidate_nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return entries for buckets within the size limit, skipping buckets whose members are all rebucketed.

    ``size`` and ``reach`` are zero so that every pair passes the size filter.
    """
    members = collisions.filter(F.col("n") <= config.crowd).join(
        candidate_nodes, "node"
    )
    buckets = members.groupBy("bucket").agg(
        F.collect_list("node").alias("nodes"), F.every("crowded").alias("covered")
    )
    return buckets.filter("not covered").selectExpr(
        "bucket", "explode(nodes) as node", "0 as size", "0D as reach"
    )


def _rare_shingle_buckets(
    texts: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return a bucket entry for each shingle that could be the rarest one a text shares with a similar text.

    The overlap is then limited to that shingle and those after it in rarest-first order, so ``reach`` is an
    upper bound on the other text's ``size``. Each repeat of a shingle within a text counts as a distinct shingle.
    """

    def expand_shingles(batch: pa.RecordBatch) -> list[pa.Array]:
        strips, doc_idx, _ = weighted_shingles(
            batch["text"], config.shingle_words
        ).unit_strips()
        return [group_into_lists(strips.view(np.int64), np.bincount(doc_idx))]

    shingle_array = arrow_struct_column(
        expand_shingles, "units array<bigint>", text=F.col("text")
    )["units"]
    shingles = store(texts.select("node", shingle_array.alias("units")))
    members = shingles.select(
        "node", F.size("units").alias("size"), F.explode("units").alias("bucket")
    )
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("n", "bucket")), asc=False
    )["bucket"]
    shared_shingles = members.join(_count_shared_buckets(members), "bucket")
    sorted_shingles = shared_shingles.groupBy("node", "size").agg(
        most_frequent_first.alias("all")
    )
    # Add 0.5 so that rounding error cannot exclude a pair exactly at the threshold.
    max_match_size = (
        (F.col("commoner") + 1) * (1 + 1 / config.threshold) - F.col("size") + 0.5
    )
    return (
        sorted_shingles.select(
            "node", "size", F.posexplode("all").alias("commoner", "bucket")
        )
        .select("bucket", "node", "size", max_match_size.alias("reach"))
        .filter(F.col("reach") >= F.col("size") * config.threshold)
    )


def _with_bucket_representatives(entries: DataFrame) -> DataFrame:
    """Add each bucket's most typical member as ``hub`` and drop entries that cannot match within their bucket."""
    representative = F.max(
        F.struct(
            (F.col("reach") - F.col("size")).alias("slack"), "node", "size", "reach"
        )
    )
    bucket_stats = entries.groupBy("bucket").agg(
        representative.alias("hub"),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
        F.count("*").alias("n"),
    )
    return (
        entries.join(materialize(bucket_stats.filter("n > 1")), "bucket")
        .filter("least <= reach and size <= most")
        .selectExpr(
            *entries.columns,
            "hub.node as hub",
            "hub.size <= reach and size <= hub.reach as fits_hub",
        )
    )


def _cross_cluster_pairs(
    entries: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return pairs that share a bucket, pass the size filter and belong to different clusters.

    At least one node in each pair is outside the cluster of the bucket's representative.
    """
    entries = store(
        relabel(
            relabel(entries.withColumn("root", F.col("node")), "root", components),
            "hub",
            components,
        )
    )
    unmatched = entries.filter("root != hub").select(
        "bucket", F.struct("node", "root", "size", "reach").alias("stray")
    )
    pairs = entries.join(unmatched, "bucket").filter(
        "root != stray.root and size <= stray.reach and stray.size <= reach"
    )
    return distinct_pairs(pairs, "node", "stray.node")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def compute_similarity(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            weighted_jaccard(
                *(
                    weighted_shingles(column, config.shingle_words)
                    for column in batch.columns
                )
            )
        ]

    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"text_{side}")
            ),
            side,
        )
    exact_similarity = arrow_struct_column(
        compute_similarity, "similarity double", a=F.col("text_a"), b=F.col("text_b")
    )
    scored_pairs = pairs.select("a", "b", exact_similarity.alias("exact"))
    return scored_pairs.filter(F.col("exact.similarity") >= config.threshold).drop(
        "exact"
    )
