"""Tests for tokenizers, sequence packing and the token count ledger."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyray.llm import jobs
from tallyray.llm.packing import collate_batches, optimal_boundaries, pack_documents
from tallyray.llm.token_counts import TokenLedger, count_tokens
from tallyray.llm.tokenizer import Tokenizer
from tallyray.sources.outputs import OutputFolder
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import assert_rows, collect_rows

TOKENIZER = Tokenizer()
# The same vocabulary loaded with Hugging Face tokenizers, which encodes each text as a whole.
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" \n\t\xa0　'sae1.é語🙂", max_size=14), min_size=1, max_size=4))
@example(["<| |>", "a<| |> |><|", " |>"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert TOKENIZER.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_long_whitespace_run_round_trips(blank):
    text = f"a{blank * 1_100_000}b"
    assert (
        REFERENCE_TOKENIZER.decode(TOKENIZER.encode(pa.array([text]))[0].as_py())
        == text
    )


@pytest.mark.parametrize(
    "file, size", [("byte_bpe_50k.json", 50_257), ("piece_bpe_32k.model", 32_000)]
)
def test_other_tokenizer_formats_encode_special_tokens_as_plain_text(file, size):
    empty, special = (
        Tokenizer(file).encode(pa.array(["", "<|endoftext|></s>"])).to_pylist()
    )
    assert (Tokenizer(file).size, empty) == (size, []) and not {2, 50_256} & set(
        special
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**12), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def padded_size(widths):
        return sum(
            count * min(width for width in widths if width >= length)
            for length, count in histogram.items()
        )

    candidates = (
        [*subset, max(histogram)]
        for size in range(n_buckets)
        for subset in combinations(histogram, size)
    )
    actual = optimal_boundaries(histogram, n_buckets)
    assert (
        actual == sorted(set(actual))
        and len(actual) <= n_buckets
        and padded_size(actual) == min(map(padded_size, candidates))
    )


def test_batches_are_full_lossless_and_independent_of_partitioning(
    spark, many_partitions
):
    rows = [
        *((seed, " ".join(random_words(seed, seed % 17))) for seed in range(150)),
        (150, " ".join(random_words(0, 4000))),
        *EDGE_CASE_DOCS,
    ]
    docs = documents(spark, rows)
    options = {"max_length": 48, "buckets": 4, "token_budget": 200}
    packed_df = pack_documents(docs, TOKENIZER, **options)
    sequences = packed_df.collect()
    batches = defaultdict(list)
    tokenized = [(doc_id, [*ids_of(text), TOKENIZER.size]) for doc_id, text in rows]
    chunks = [
        (doc_id, i // 48, *ids[i : i + 48])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 48)
    ]
    assert Counter(
        (row.doc_id, row.piece, *row.token_ids) for row in sequences
    ) == Counter(chunks)

    widths = optimal_boundaries(Counter(row.n_tokens for row in sequences), 4)
    for row in sequences:
        assert (
            row.padded_length
            == widths[row.bucket]
            == min(width for width in widths if width >= len(row.token_ids))
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch for batch, _ in batches) == list(range(len(batches)))
    for (batch, width), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= 200 // width
        assert len(slots) == 200 // width or (batch + 1, width) not in batches
    assert_rows(pack_documents(docs.repartition(3), TOKENIZER, **options), sequences)

    for batch in collate_batches(packed_df, pad_id=-1).collect():
        assert [
            ids.count(-1) + length
            for ids, length in zip(batch.input_ids, batch.lengths)
        ] == ([batch.padded_length] * len(batches[batch.batch_id, batch.padded_length]))


def test_packing_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER).collect() == []


def counts(spark, rows, *tokenizer_versions):
    return count_tokens(
        documents(spark, rows, ", source string, lang string"),
        tokenizer_versions or [TOKENIZER],
    )


def reference_token_counts(rows, version=TOKENIZER.version):
    groups = defaultdict(list)
    for _, text, source, lang in rows:
        groups[source, lang, version].append(
            (1, len((text or "").encode()), len(ids_of(text)))
        )
    return [
        (*group_key, *map(sum, zip(*doc_counts)))
        for group_key, doc_counts in groups.items()
    ]


def test_totals_match_full_recount_after_upserts_and_deletes(spark, tmp_path):
    ledger = TokenLedger(OutputFolder(spark, str(tmp_path)))
    other_tokenizer = Tokenizer("byte_bpe_50k.json")
    edge_cases = [(*row, None, "en") for row in EDGE_CASE_DOCS]
    long_text = " ".join(random_words(1, 30_000))
    initial = [
        (1, "uno dos", "blog", "es"),
        (2, long_text, "blog", "en"),
        (3, "gone", "shop", None),
        *edge_cases,
    ]
    assert ledger.totals().collect() == [] and ledger.commit(
        "first", counts(spark, initial, TOKENIZER, other_tokenizer)
    )
    assert_rows(
        ledger.totals(),
        reference_token_counts(initial)
        + reference_token_counts(initial, other_tokenizer.version),
    )

    upserts = [
        (1, "one two three", "wiki", "en"),
        (4, "new", "blog", "en"),
        (-4, "once", None, "en"),
    ]
    assert ledger.commit(
        "second",
        counts(spark, upserts),
        documents(spark, [(3, ""), (3, ""), (None, ""), (77, "")]),
    )
    assert not ledger.commit("first", counts(spark, initial))
    remaining = [row for row in initial if row[0] not in (3, None)]
    current = [row for row in remaining if row[0] not in (1, -4)] + upserts
    assert_rows(
        ledger.totals(),
        reference_token_counts(current)
        + reference_token_counts(remaining, other_tokenizer.version),
    )
    assert ledger.documents().filter("doc_id = 1").count() == 2


def test_uncommitted_batch_has_no_effect(spark, tmp_path):
    ledger = TokenLedger(OutputFolder(spark, str(tmp_path)))
    ledger.commit("batch", counts(spark, [(1, "a first attempt", "blog", "en")]))
    (success_marker,) = tmp_path.glob("totals/*/*/_SUCCESS")
    success_marker.unlink()
    assert ledger.totals().collect() == []
    assert ledger.commit("batch", counts(spark, []))
    assert ledger.totals().collect() == ledger.documents().collect() == []


def test_update_token_totals_is_idempotent(spark, data, tmp_path):
    first_run = collect_rows(
        jobs.update_token_totals(spark, data("sf0.001"), str(tmp_path))
    )
    docs = jobs.read_corpus_table(spark, data("sf0.001"), "documents")
    assert_rows(
        first_run,
        reference_token_counts(
            docs.select("doc_id", "text", "source", "lang").collect()
        ),
    )
    assert_rows(
        jobs.update_token_totals(spark, data("sf0.001"), str(tmp_path)), first_run
    )
