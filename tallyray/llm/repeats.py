"""Exact substring deduplication using suffix arrays over shards of the corpus.

A suffix array only finds repeats within its own shard, so identical windows must be co-located.
Each window is assigned an *anchor* (minimizer): the minimum hash of its fixed-size substrings, which is
the same for identical windows. Consecutive windows with the same anchor form a *segment*. Segments whose
anchor occurs only once cannot contain a repeat and are filtered out. The rest are deduplicated with a copy
count and partitioned by anchor, and each shard is searched using its Burrows-Wheeler transform.

A skewed anchor has too many distinct segments for one shard, e.g. at the edge of a very common passage.
Its segments are processed recursively with longer anchors. A window-length anchor has only one distinct
segment, so the recursion terminates with bounded shard sizes and no missed repeats.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.llm.batches import (
    Columns,
    arrow_struct_column,
    expand_counts,
    flatten_bytes,
    map_slices,
    run_starts,
)
from tallyray.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_ranges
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
from tallyray.runtime import materialize

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 16


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    name: str = "repeated_spans",
) -> DataFrame:
    """Add a column ``name`` with the maximal UTF-8 byte ranges of each text covered by repeated substrings.

    A substring is repeated if it has at least ``min_bytes`` bytes and also occurs at another position, in the
    same text or a different one. All occurrences count, including overlapping ones. Ranges are sorted and
    half-open: ``[start, end)``. Null, empty and shorter texts have no ranges. Duplicate rows count as repeats
    of each other; ids may be null or duplicated. ``shard_bytes`` bounds memory use and doesn't affect the result.
    """
    if not (0 < min_bytes <= MAX_SYMBOLS // 8 and 0 < shard_bytes <= MAX_SYMBOLS // 8):
        raise ValueError(
            f"min_bytes and shard_bytes must lie between 1 and {MAX_SYMBOLS // 8}"
        )
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
    )
    corpus = docs.select(
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).alias("copies"),
    )
    with workspace(docs.sparkSession) as materialize_temp:
        spans = materialize(
            _find_repeated_spans(
                corpus, min_bytes, anchor_sizes, shard_bytes, materialize_temp
            )
        )
    return left_join_results(
        docs, spans.withColumnRenamed("spans", name), row_key()
    ).withColumn(name, F.coalesce(name, F.array()))


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, dropping partial UTF-8 characters if ``whole_characters`` is set."""

    def remove_spans(batch: pa.RecordBatch) -> list[list[bytes | None]]:
        texts = batch["data"].to_pylist()
        for row_idx, row_spans in enumerate(batch["spans"].to_pylist()):
            if row_spans:
                boundaries = [
                    0,
                    *(
                        offset
                        for span in row_spans
                        for offset in (span["start"], span["end"])
                    ),
                    None,
                ]
                fragments = [
                    texts[row_idx][start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ]
                if whole_characters:
                    fragments = [
                        fragment.decode(errors="ignore").encode()
                        for fragment in fragments
                    ]
                texts[row_idx] = b"".join(fragments)
        return [texts]

    # Pass null for texts without spans to avoid serializing them to Python workers.
    data = text.cast("binary")
    return F.coalesce(
        arrow_struct_column(
            remove_spans,
            "kept binary",
            data=F.when(F.size(spans) > 0, data),
            spans=spans,
        )["kept"],
        data,
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``, keeping it valid UTF-8.

    Documents left blank by the removal are dropped. Texts without repeats, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    clean_text = remaining_bytes(
        F.col("text"), F.col(spans_col), whole_characters=True
    ).cast("string")
    cleaned = with_repeated_spans(docs, min_bytes, name=spans_col).withColumn(
        "text", clean_text
    )
    return cleaned.filter((F.size(spans_col) == 0) | F.col("text").rlike(r"\S")).drop(
        spans_col
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges.

    The ranges are runs of distinct windows, so sorting them by start also sorts them by end.
    """
    first_ranges = F.filter(
        ranges,
        lambda span, i: F.coalesce(
            F.get(ranges, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_ranges = F.filter(
        ranges,
        lambda span, i: F.coalesce(
            span["end"] < F.get(ranges, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _find_repeated_spans(
    corpus: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    shard_bytes: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return ``key`` and merged ``spans`` for each row of ``corpus`` (``key``, ``data``, ``copies``) that has repeats."""
    anchor_size, *larger_sizes = anchor_sizes
    key_type = corpus.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, size int, anchor bigint, digest bigint, copies int, periodic boolean"
    segments = materialize_temp(
        map_slices(
            corpus,
            partial(_split_segments, length=length, anchor_size=anchor_size),
            schema,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("periodic").cast("int")).alias("n")
    )
    candidates = materialize_temp(
        prefiltered_join(
            segments.drop("periodic"),
            materialize_temp(anchor_counts.filter("n > 1").drop("n")),
            "anchor",
        )
    )

    unique_segments = materialize_temp(
        candidates.groupBy("anchor", "digest", "size").agg(
            F.least(F.sum("copies"), F.lit(2)).alias("copies"),
            F.min(F.struct("key", "start")).alias("first"),
        )
    )
    anchor_loads = unique_segments.groupBy("anchor").agg(
        (F.sum("size") - F.max("size")).alias("load")
    )
    skewed_anchors = broadcast_if_small(
        materialize_temp(
            anchor_loads.filter(
                (F.col("load") > shard_bytes) & F.lit(bool(larger_sizes))
            )
        )
    )
    segment_refs = F.collect_list(
        F.struct("anchor", "digest", "copies", "first.start", "size")
    ).alias("wanted")
    source_rows = prefiltered_join(
        corpus.drop("copies"),
        materialize_temp(unique_segments.groupBy("first.key").agg(segment_refs)),
    ).dropDuplicates(["key"])
    segment_data = materialize_temp(
        map_slices(
            source_rows,
            _extract_segment_bytes,
            "anchor bigint, digest bigint, copies int, data binary",
        )
    )

    shards = (
        segment_data.join(skewed_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_repeats = partial(
        _find_repeats_in_shards, length=length, shard_bytes=shard_bytes
    )
    matches = materialize_temp(
        map_slices(
            shards, find_repeats, "anchor bigint, digest bigint, first int, last int"
        )
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = segment_data.join(skewed_anchors, "anchor").select(
            F.struct("anchor", "digest").alias("key"), "data", "copies"
        )
        skewed_spans = materialize_temp(
            _find_repeated_spans(
                skewed_segments, length, larger_sizes, shard_bytes, materialize_temp
            )
        )
        matches = matches.union(skewed_spans.select("key.*", F.inline("spans")))
    absolute_spans = candidates.join(matches, ["anchor", "digest"]).selectExpr(
        "key", "start + first as start", "start + last as end"
    )
    return absolute_spans.groupBy("key").agg(
        let(F.sort_array(F.collect_set(F.struct("start", "end"))), _merge_ranges).alias(
            "spans"
        )
    )


def _split_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_size: int
) -> Iterator[Columns]:
    """Split each byte string into segments.

    A segment is ``periodic`` if its anchor recurs within it, meaning it may contain an internal repeat.
    """
    ngrams_per_window = length - anchor_size + 1
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
    powers = np.cumprod(np.repeat(bases, _WINDOWS_PER_CHUNK + length, axis=1), axis=1)
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < length:
            continue
        chunk_starts = range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK)
        chunk_results = [
            _compute_minimizers(
                data[pos : pos + _WINDOWS_PER_CHUNK + length - 1],
                anchor_size,
                ngrams_per_window,
                powers,
            )
            for pos in chunk_starts
        ]
        anchors, starts_with_anchor = map(np.concatenate, zip(*chunk_results))

        split_points = np.union1d(run_starts(anchors), offsets[offsets < len(anchors)])
        row_idx = np.searchsorted(offsets, split_points, "right") - 1
        ends = np.minimum(
            np.r_[split_points[1:], len(anchors)], offsets[row_idx + 1] - length + 1
        )
        # Drop windows that cross a string boundary and split long periodic runs.
        run_idx, part_idx = expand_counts(
            np.maximum(0, -((split_points - ends) // ngrams_per_window))
        )
        starts, row_idx = (
            split_points[run_idx] + part_idx * ngrams_per_window,
            row_idx[run_idx],
        )
        ends = np.minimum(starts + ngrams_per_window, ends[run_idx])
        anchor_positions = np.flatnonzero(starts_with_anchor)
        is_periodic = np.searchsorted(anchor_positions, ends - 1) > np.searchsorted(
            anchor_positions, starts
        )
        sizes, view = ends - starts + length - 1, memoryview(data)
        digests = [
            xxhash.xxh3_64_intdigest(view[pos : pos + size])
            for pos, size in zip(starts.tolist(), sizes.tolist())
        ]
        hashes = anchors[starts].view(np.int64), np.array(digests, np.uint64).view(
            np.int64
        )
        yield batch["key"].take(row_idx), starts - offsets[
            row_idx
        ], sizes, *hashes, batch["copies"].take(row_idx), is_periodic


def _compute_minimizers(
    data: np.ndarray, ngram_size: int, ngrams_per_window: int, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum rolling hash of each window's byte n-grams, and whether its first n-gram has that hash."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1, : len(data)], out=prefix_sums[1:])
    min_hashes = hashes = (
        prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    ) * powers[0, ngram_size : len(data) + 1]
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _extract_segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        strings, segment_refs = batch["data"].to_pylist(), batch["wanted"].flatten()
        row_indices, _ = expand_counts(batch["wanted"].value_lengths().to_numpy())
        locations = zip(
            row_indices.tolist(),
            segment_refs.field("start").to_pylist(),
            segment_refs.field("size").to_pylist(),
        )
        data = [
            strings[row_idx][start : start + size] for row_idx, start, size in locations
        ]
        yield segment_refs.field("anchor"), segment_refs.field(
            "digest"
        ), segment_refs.field("copies"), data


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[Columns]:
    for shard in _iter_shards(batches, shard_bytes):
        row_idx, starts, ends = find_repeated_ranges(
            *flatten_bytes(shard["data"]), shard["copies"].to_numpy(), length
        )
        yield shard["anchor"].take(row_idx), shard["digest"].take(row_idx), starts, ends


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by anchor into shards at the first anchor boundary after every ``shard_bytes`` bytes."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchor_starts = run_starts(buffer["anchor"].to_numpy())
        byte_offsets = np.r_[0, np.cumsum(pc.binary_length(buffer["data"]).to_numpy())]
        shard_starts = anchor_starts[
            run_starts(byte_offsets[anchor_starts] // shard_bytes)
        ]
        for start, end in zip(shard_starts, shard_starts[1:]):
            yield buffer.slice(start, end - start)
        buffer = buffer.slice(shard_starts[-1])
    if buffer is not None:
        yield buffer
