"""Build training batches with minimal padding using optimal length buckets and a per-batch token budget."""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyray.functions.hashing import random_key
from tallyray.llm.batches import Columns, expand_counts, group_into_lists, map_slices
from tallyray.llm.frames import text_or_empty
from tallyray.llm.tokenizer import ENCODE_BATCH_BYTES, Tokenizer
from tallyray.sources.outputs import write_scratch_table

MAX_BUCKETS = 64

# Each bucket is ranked in up to 2**14 sub-partitions (lanes) of about this many tokens, so no task sorts a whole bucket.
_LANE_TOKENS = 1 << 20
_MAX_LANE_BITS = 14


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket upper bounds that minimize total padding.

    ``histogram`` maps each sequence length to its count. Ties are broken in favor of lower boundaries.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.r_[
        0, np.cumsum([histogram[length] for length in lengths.tolist()])
    ]
    # Dynamic programming: ``cost[end]`` is the minimum padded size of the ``end`` shortest lengths at the current bucket count.
    cost = cumulative_counts * np.r_[0, lengths]
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        best_split = np.zeros(len(cost), np.int64)
        for end in range(len(lengths), 0, -1):
            candidate_costs = (
                cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
            )
            best_split[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[best_split[end]]
        backpointers.append(best_split)
    ends = [len(lengths)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def tokenize_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    """Tokenize each text, append an EOS token and split it into sequences of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece``, ``n_tokens`` and ``token_ids``. The EOS token id is ``tokenizer.size``.
    A null or empty text produces only the EOS token.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = tokenizer.encode(batch["text"])
            doc_lengths = tokens.value_lengths().to_numpy() + 1
            token_ids = np.insert(
                tokens.flatten().to_numpy(), np.cumsum(doc_lengths - 1), tokenizer.size
            )
            row_idx, piece_idx = expand_counts(-(-doc_lengths // max_length))
            lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * max_length, max_length
            )
            yield batch["doc_id"].take(row_idx), piece_idx, lengths, group_into_lists(
                token_ids, lengths
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, n_tokens int, token_ids array<int>"
    )
    return map_slices(texts, tokenize_batches, schema, ENCODE_BATCH_BYTES)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence from ``tokenize_sequences`` a ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    Bucket boundaries minimize padding over the whole corpus. Each batch holds as many padded sequences from
    one bucket as fit in ``token_budget``; only a bucket's last batch can be partial. The shuffle is
    deterministic for a given ``seed`` on any cluster. No tokens are dropped, duplicate rows are preserved,
    ids may be null or duplicated, and other columns are ignored.
    """
    if not (0 < max_length <= token_budget and 0 < buckets <= MAX_BUCKETS):
        raise ValueError(
            f"expected 0 < max_length <= token_budget and 1 to {MAX_BUCKETS} buckets"
        )
    sequences = tokenize_sequences(docs, tokenizer, max_length)
    keyed = write_scratch_table(
        sequences.withColumn(
            "draw", random_key(seed, "packing", "doc_id", "piece", "token_ids")
        )
    )
    # Safe to collect: the histogram has at most ``max_length`` rows.
    histogram = dict(keyed.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]
    bucket_counts = [0] * len(boundaries)
    for bucket, count in zip(
        np.searchsorted(boundaries, list(histogram)), histogram.values()
    ):
        bucket_counts[bucket] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_offsets = np.cumsum(
        [0, *(-(-n // batch_size) for n, batch_size in zip(bucket_counts, batch_sizes))]
    ).tolist()

    max_bucket_tokens = max(
        n * boundary for n, boundary in zip(bucket_counts, boundaries)
    )
    lane_bits = min(
        _MAX_LANE_BITS,
        max(8, math.ceil(math.log2(1 + max_bucket_tokens / _LANE_TOKENS))),
    )
    bucket = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries[:-1]),
        F.lit(0),
    )
    bucketed = keyed.withColumns(
        {"bucket": bucket, "lane": F.shiftright("draw", 64 - lane_bits)}
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - F.col("count")
    # Safe to broadcast: there are at most ``MAX_BUCKETS << _MAX_LANE_BITS`` lanes.
    offsets = F.broadcast(
        bucketed.groupBy("bucket", "lane")
        .count()
        .select("bucket", "lane", lane_offset.alias("earlier"))
    )
    rank_in_lane = (
        F.row_number().over(
            Window.partitionBy("bucket", "lane").orderBy("draw", "doc_id", "piece")
        )
        - 1
    )
    ranked = bucketed.join(offsets, ["bucket", "lane"]).withColumns(
        {
            "rank": F.col("earlier") + rank_in_lane,
            "capacity": F.lit(batch_sizes)[F.col("bucket")],
        }
    )
    return ranked.select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        F.lit(boundaries)[F.col("bucket")].alias("padded_length"),
        (F.lit(batch_offsets)[F.col("bucket")] + F.expr("rank div capacity")).alias(
            "batch_id"
        ),
        F.expr("int(rank % capacity)").alias("slot"),
        "token_ids",
    )


def collate_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Collate the output of ``pack_documents`` into one row per batch.

    Each row has ``doc_ids``, unpadded ``lengths`` and padded ``input_ids``, ordered by slot.
    """
    padded_ids = F.concat(
        "token_ids",
        F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    batches = packed.groupBy("batch_id", "padded_length").agg(slots.alias("slots"))
    return batches.selectExpr(
        "batch_id",
        "padded_length",
        "slots.doc_id as doc_ids",
        "slots.n_tokens as lengths",
        "slots.ids as input_ids",
    )
