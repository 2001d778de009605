"""Tests for repeated substring detection, checked against a brute-force sliding-window count."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyray.llm import burrows_wheeler, jobs, repeats
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import assert_rows, read_rows


def reference_repeated_spans(strings, length):
    window_counts = Counter(
        hash(data[i : i + length])
        for data in strings
        for i in range(len(data) - length + 1)
    )
    for data in strings:
        covered = np.zeros(len(data) + 2, int)
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                covered[i + 1 : i + length + 1] = 1
        yield np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist()


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_bounded_lcp_array_matches_brute_force(text, limit):
    symbols = np.array([*text, 0], np.int16)
    suffix_array = burrows_wheeler.suffix_array(symbols)
    suffixes = [symbols[i:].tolist() for i in suffix_array]
    assert suffixes == sorted(symbols[i:].tolist() for i in range(len(symbols)))
    expected = [
        0,
        *(
            min(limit, len(os.path.commonprefix(pair)))
            for pair in zip(suffixes, suffixes[1:])
        ),
    ]
    assert (
        burrows_wheeler.bounded_lcp_array(symbols[suffix_array - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "length, shard_bytes", [(1, 50), (32, 60), (400, repeats.SHARD_BYTES)]
)
def test_spans_are_exact_regardless_of_sharding(spark, length, shard_bytes):
    # Many texts share a passage in different contexts, which makes its anchors hot keys at every anchor size.
    passage = " ".join(random_words(0, 90))
    long_text = " ".join(random_words(1, 25_000))
    texts = [
        " ".join([*random_words(seed, 9), passage, *random_words(-seed, 9)])
        for seed in range(2, 30)
    ]
    texts += [
        long_text,
        long_text[65_300:66_000],
        "a" * (length + 1),
        "b" * length,
        "xyz" * 700,
        f"{long_text[:450]}|{long_text[:450]}",
    ]
    texts += [passage[: length // 2], passage[length // 2 : length]]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        *[(99, " ".join(random_words(99, 80)))] * 2,
    ]
    spans_df = repeats.with_repeated_spans(documents(spark, rows), length, shard_bytes)
    expected = reference_repeated_spans(
        [(text or "").encode() for _, text in rows], length
    )
    actual = (
        (row.doc_id, row.key, str(list(map(list, row.repeated_spans))))
        for row in spans_df.collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, "mine", str(spans)) for (doc_id, _), spans in zip(rows, expected)
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_only_emptied_documents(spark):
    # The two accented letters share their first UTF-8 byte, so the repeat ends inside a character.
    shared = "a passage that comes again"
    docs = documents(
        spark,
        [
            (1, f"one{shared}é!"),
            (2, f"two{shared}è?"),
            (3, f" {shared}"),
            *EDGE_CASE_DOCS,
        ],
    )
    deduplicated_df = repeats.remove_repeats(docs, min_bytes=20)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "one!"), (2, "two?"), *EDGE_CASE_DOCS],
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_reference_on_generated_documents(spark, data):
    ids, texts = zip(
        *((row[0], row[1].encode()) for row in read_rows(data("sf0.001"), "documents"))
    )
    expected = []
    for doc_id, text, spans in zip(ids, texts, reference_repeated_spans(texts, 400)):
        boundaries = [0, *np.ravel(spans).tolist(), len(text)]
        cleaned = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows(
        jobs.report_repeated_passages(spark, data("sf0.001")).drop("repeated_spans"),
        expected,
    )
