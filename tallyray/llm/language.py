"""Span-level language identification for mixed-language text.

A word is a run of letters in one script, including combining marks such as vowel signs and accents. Each word is
scored against the languages that use its script, with naive Bayes over character unigrams, bigrams and trigrams.
Viterbi decoding then labels the spans, applying a penalty for each language switch.
"""

import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.kernels.arrays import to_list_array, to_matrix
from tallyray.llm.batches import (
    Columns,
    arrow_struct_column,
    expand_counts,
    group_into_lists,
    run_starts,
    slice_batches,
)
from tallyray.llm.frames import text_or_empty, with_struct_fields
from tallyray.operators.tasks import sum_over_tasks
from tallyray.runtime import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Maps the first code point of each Unicode range to its script. Kana is treated as Han because words mix the two.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3000: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Han",
    0xFFA0: "Other",
    0x20000: "Han",
}

_SCRIPTS = sorted(set(SCRIPT_RANGES.values()))
_RANGE_STARTS = list(SCRIPT_RANGES)
_RANGE_SCRIPTS = [_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()]
_NO_SCRIPT, _COMBINING = -1, -2
_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NGRAMS_PER_LETTER = 3

# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01
# Weight of the pooled n-gram frequencies interpolated into each language's, to avoid zero probabilities.
_SMOOTHING_WEIGHT = 0.01
_EXCLUDED_SCORE = -1e6


class _WordFeatures(NamedTuple):
    """Per-word document index (``owner``), start offset, length and script, plus per-letter n-gram hashes."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    grams: Sequence[np.ndarray]


def _extract_word_features(texts: pa.Array) -> _WordFeatures:
    strings = texts.to_pylist()
    doc_offsets = np.cumsum([1, *(len(text) + 1 for text in strings)])
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.int32)
    char_counts = np.bincount(code_points)
    lower_lookup = np.zeros(len(char_counts), np.uint32)
    script_lookup = np.full(len(char_counts), _NO_SCRIPT, np.int8)
    for code_point in np.flatnonzero(char_counts).tolist():
        if chr(code_point).isalpha():
            lower_lookup[code_point] = ord(chr(code_point).lower()[0])
            script_lookup[code_point] = _RANGE_SCRIPTS[
                bisect_right(_RANGE_STARTS, code_point) - 1
            ]
        elif unicodedata.category(chr(code_point)).startswith("M"):
            lower_lookup[code_point], script_lookup[code_point] = code_point, _COMBINING
    letters = lower_lookup.take(code_points)
    scripts = script_lookup.take(code_points)
    # Combining marks inherit the script of the preceding character, so they never start a word.
    marks = np.flatnonzero(scripts == _COMBINING)
    scripts[marks] = scripts[
        np.maximum.accumulate((marks - 1) * (scripts[marks - 1] != _COMBINING))
    ]
    letters[marks[scripts[marks] == _NO_SCRIPT]] = 0
    boundaries = run_starts(scripts)
    is_word = scripts[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]

    hashes = np.uint32(0)
    ngrams = []
    letter_idx = np.flatnonzero(scripts[1:] >= 0)
    for shifted_letters in (letters[1:], letters, letters[2:]):
        hashes = (hashes ^ shifted_letters.take(letter_idx)) * np.uint32(0x9E3779B1)
        ngrams.append((hashes >> np.uint32(32 - _NGRAM_HASH_BITS)).astype(np.intp))
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    return _WordFeatures(
        doc_idx, starts - doc_offsets[doc_idx], lengths, scripts[starts], ngrams
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word, given ``scores[label, word]`` and per-document ``word_counts``.

    Decoding is vectorized across documents, longest first, so the number of steps is the maximum word count.
    """
    doc_idx, step_idx = expand_counts(word_counts)
    step_offsets = np.r_[0, np.cumsum(np.bincount(step_idx))]
    packed_idx = (
        step_offsets[step_idx]
        + np.argsort(np.argsort(-word_counts, kind="stable"))[doc_idx]
    )
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))
    # The forward pass sets ``path_scores`` to each label's best path score, relative to the best at that step.
    prev_scores = np.zeros((len(scores), len(word_counts)), scores.dtype)
    for start, end in step_ranges:
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -switch_penalty)
    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -switch_penalty
    positions = np.arange(len(packed_idx))
    for (start, _), (next_start, end) in zip(step_ranges[-2::-1], step_ranges[:0:-1]):
        next_labels = labels[next_start:end]
        active = slice(start, start + end - next_start)
        np.copyto(
            labels[active],
            next_labels,
            where=keep_label[next_labels, positions[active]],
        )
    return labels[packed_idx]


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier. Each ``counts`` row holds a language's hashed n-gram counts, then word counts by script."""

    languages: Sequence[str]
    counts: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per language."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "counts": to_list_array(self.counts, np.int64),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, df: DataFrame) -> "LanguageModel":
        """Load a model from a DataFrame produced by ``to_table``."""
        table = df.toArrow().sort_by("lang")
        return cls(
            table["lang"].to_pylist(),
            to_matrix(table["counts"]) if len(table) else np.zeros((0, 0)),
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from ``text`` alone.

        Each span has a ``lang`` and character offsets from the ``start`` of its first word to the ``end`` of
        its last. ``lang_pred`` is the language with the most letters, with ties broken alphabetically.
        ``score`` is that language's fraction of the letters times its probability given those letters.
        A language switch must improve the log likelihood by ``switch_penalty``. Words in an unknown script
        inherit the language of neighbouring words. Null texts and texts with no letters are labelled ``und``
        with score 0, as are all texts if the model is empty.
        """
        schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
        if not self.languages:
            default_prediction = F.struct(
                F.lit(UNDETERMINED), F.lit(0.0), F.array()
            ).cast(f"struct<{schema}>")
            return with_struct_fields(
                docs, default_prediction, ["lang_pred", "score", "spans"]
            )
        ngram_counts = self.counts[:, :_NGRAM_BUCKETS]
        script_counts = self.counts[:, _NGRAM_BUCKETS:]
        pooled_freq = (ngram_counts.sum(axis=0) + 1) / (
            ngram_counts.sum() + _NGRAM_BUCKETS
        )
        lang_freq = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        # A letter's n-grams overlap, so scale their weights down to avoid overcounting the evidence.
        weights = (
            np.log(
                (1 - _SMOOTHING_WEIGHT) * lang_freq / pooled_freq + _SMOOTHING_WEIGHT
            )
            / _NGRAMS_PER_LETTER
        ).astype(np.float32)
        uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            words = _extract_word_features(batch["text"])
            scores = _score_words(words, weights, uses_script)
            labels = viterbi_decode(
                scores, np.bincount(words.owner, minlength=len(batch)), switch_penalty
            )
            dominant, confidence = _dominant_language(words, scores, labels, len(batch))
            return (
                lang_codes.take(dominant),
                confidence,
                _build_language_spans(words, labels, lang_codes, len(batch)),
            )

        return with_struct_fields(
            docs,
            arrow_struct_column(predict_batch, schema, text=text_or_empty()),
            ["lang_pred", "score", "spans"],
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model by counting n-grams and scripts in the full ``text`` per ``lang``, ignoring unlabelled rows."""
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    lang_rows = collect_small(
        labelled_docs.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    languages = sorted(row.lang for row in lang_rows)
    n_features = _NGRAM_BUCKETS + len(_SCRIPTS)
    if not languages:
        return LanguageModel([], np.zeros((0, n_features), np.int64))

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(len(languages) * n_features, np.int64)
        for batch in slice_batches(batches):
            words = _extract_word_features(batch["text"])
            offsets = (
                n_features
                * np.array(
                    [languages.index(lang) for lang in batch["lang"].to_pylist()]
                )[words.owner]
            )
            np.add.at(totals, offsets + _NGRAM_BUCKETS + words.script, 1)
            offsets = np.repeat(offsets, words.length)
            for ngrams in words.grams:
                np.add.at(totals, offsets + ngrams, 1)
        return totals

    n_tasks = max(1, labelled_docs.rdd.getNumPartitions())
    counts = sum_over_tasks(
        labelled_docs, count_features, len(languages) * n_features, n_tasks, np.int64
    )
    return LanguageModel(languages, counts.reshape(-1, n_features))


def _score_words(
    words: _WordFeatures, weights: np.ndarray, uses_script: np.ndarray
) -> np.ndarray:
    """Return ``[language, word]`` log likelihoods, skipping languages that are not a candidate for any word."""
    is_candidate = uses_script[:, words.script]
    scores = np.where(
        is_candidate.any(axis=0),
        np.float32(_EXCLUDED_SCORE),
        np.zeros(is_candidate.shape, np.float32),
    )
    word_offsets = np.cumsum(words.length) - words.length
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = sum(weights[lang_idx].take(ngrams) for ngrams in words.grams)
        np.copyto(
            scores[lang_idx],
            np.add.reduceat(letter_scores, word_offsets),
            where=is_candidate[lang_idx],
        )
    return scores


def _dominant_language(
    words: _WordFeatures, scores: np.ndarray, labels: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    n_languages = len(scores)
    doc_idx = np.arange(n_docs)
    letter_counts = np.bincount(
        labels * n_docs + words.owner, words.length, n_languages * n_docs
    ).reshape(n_languages, n_docs)
    dominant = letter_counts.argmax(axis=0)
    n_letters = letter_counts.sum(axis=0)
    is_dominant = labels == dominant[words.owner]
    log_likelihoods = np.stack(
        [
            np.bincount(words.owner, lang_scores * is_dominant, n_docs)
            for lang_scores in scores
        ]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = (
        letter_counts[dominant, doc_idx]
        / np.maximum(n_letters, 1)
        * odds[dominant, doc_idx]
        / odds.sum(axis=0)
    )
    return np.where(n_letters > 0, dominant, n_languages), confidence


def _build_language_spans(
    words: _WordFeatures, labels: np.ndarray, lang_codes: pa.Array, n_docs: int
) -> pa.Array:
    first_words = run_starts(words.owner, labels)
    last_words = np.r_[first_words, len(labels)][1:] - 1
    fields = (
        words.start[first_words],
        (words.start + words.length)[last_words],
        lang_codes.take(labels[first_words]),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return group_into_lists(
        spans, np.bincount(words.owner[first_words], minlength=n_docs)
    )
