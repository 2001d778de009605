"""Licence detection using the Dice coefficient of word bigrams. Uses only Spark SQL functions, with no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.llm.frames import let, text_or_empty
from tallyray.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARS = 5_000_000

# Matches a copyright line up to the end of its sentence.
_COPYRIGHT_LINE_PATTERN = r"(?m)^[^\p{L}\p{N}\n]{0,20}(?:copyright (?:\(c\)|©|\d{4})|(?:\(c\)|©) ?\d{4})[^.\n]*"
# Paragraph, line and sentence separators. A line containing only comment markers counts as blank.
_SEPARATORS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s|\n")
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array of each detected ``license`` and its best ``dice``, by descending score, then name.

    The full text and each paragraph, line and sentence are compared with ``templates``, a sequence of
    (licence, text) pairs. Matching ignores case, punctuation, copyright lines and the spelling of "licence".
    A passage matches its most similar template, with ties broken by name, if the Dice coefficient of their
    distinct bigrams is at least ``threshold``. Null, empty and single-word texts have no matches.

    Each template is also compared with a sliding window of the same word count, so it is detected regardless of
    layout or surrounding text. Related licences share most of their text, so when matching windows overlap, only
    the top-ranked one is kept. Windows are ranked by shared bigram count times Dice coefficient.

    A coefficient of ``t`` requires each side to share at least a fraction ``t / (2 - t)`` of its bigrams. This bound
    prunes most templates before a text is split into passages, then serves as a length filter for each passage.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"expected a threshold in (0, 1] and at most {MAX_TEMPLATE_CHARS} characters of templates"
        )
    template_array, vocabulary = _build_template_literals(docs.sparkSession, templates)
    min_overlap_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE

    def find_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_overlap_ratio * F.size(template["bigrams"])
            return (F.size(known_bigrams) >= min_overlap) & (
                F.size(F.array_intersect(template["bigrams"], known_bigrams))
                >= min_overlap
            )

        return F.filter(template_array, has_min_overlap)

    def meets_threshold(match: Column) -> Column:
        return -match["negated"] >= threshold - _ROUNDING_TOLERANCE

    def scan_text(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passages = F.array_distinct(
                F.concat(F.array(text), *(F.split(text, sep) for sep in _SEPARATORS))
            )
            passage_matches = F.transform(
                F.transform(passages, _distinct_bigram_hashes),
                lambda bigrams: _best_template_match(
                    bigrams, candidates, min_overlap_ratio
                ),
            )
            windows = let(
                _bigram_hashes(text),
                lambda bigrams: _score_all_windows(
                    bigrams, candidates, min_overlap_ratio
                ),
            )
            matches = F.concat(
                F.filter(passage_matches, meets_threshold),
                _select_non_overlapping_matches(F.filter(windows, meets_threshold)),
            )
            return F.when(
                F.size(candidates) > 0, let(F.sort_array(matches), _best_per_license)
            ).otherwise(F.array())

        return let(
            let(
                F.array_intersect(_distinct_bigram_hashes(text), vocabulary),
                find_candidates,
            ),
            match_candidates,
        )

    return docs.withColumn("licenses", let(_normalize_text(text_or_empty()), scan_text))


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        _COPYRIGHT_LINE_PATTERN,
        "",
    )


def _bigram_hashes(text: Column) -> Column:
    """Return the word bigram hashes in text order."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, prev_idx: F.xxhash64(words[prev_idx], word),
        )

    return let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams)


def _distinct_bigram_hashes(text: Column) -> Column:
    """Return the distinct word bigram hashes."""
    return F.array_distinct(_bigram_hashes(text))


def _build_template_literals(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, Column]:
    """Build constant columns for the template array and the combined bigram vocabulary.

    Each template has a ``license``, its distinct ``bigrams`` and its total ``length`` in bigrams.
    """

    def build_entry(name: Column, bigrams: Column) -> Column:
        return F.struct(
            name.alias("license"),
            F.array_distinct(bigrams).alias("bigrams"),
            F.size(bigrams).alias("length"),
        )

    raw_templates = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    entries = F.transform(
        raw_templates,
        lambda pair: build_entry(pair[0], _bigram_hashes(_normalize_text(pair[1]))),
    )
    entries_json = (
        spark.range(1)
        .select(
            F.to_json(F.filter(entries, lambda entry: F.size(entry["bigrams"]) > 0))
        )
        .first()[0]
    )
    template_array = F.from_json(
        F.lit(entries_json),
        "array<struct<license: string, bigrams: array<bigint>, length: int>>",
    )
    return template_array, F.array_distinct(F.flatten(template_array["bigrams"]))


def _best_template_match(
    bigrams: Column, templates: Column, min_overlap_ratio: float
) -> Column:
    """Return the best match among templates that pass the length filter, or null if none pass.

    The Dice coefficient is negated so that the best match sorts first.
    """

    def passes_length_filter(template: Column) -> Column:
        return F.size(template["bigrams"]).between(
            min_overlap_ratio * F.size(bigrams), F.size(bigrams) / min_overlap_ratio
        )

    def score_template(template: Column) -> Column:
        template_bigrams = template["bigrams"]
        dice = (
            2
            * F.size(F.array_intersect(bigrams, template_bigrams))
            / (F.size(bigrams) + F.size(template_bigrams))
        )
        return F.struct((-dice).alias("negated"), template["license"].alias("license"))

    return F.array_min(
        F.transform(F.filter(templates, passes_length_filter), score_template)
    )


def _score_all_windows(
    text_bigrams: Column, templates: Column, min_overlap_ratio: float
) -> Column:
    """Score sliding windows for all templates, scanning the full text only once for their combined bigrams."""

    def filter_positions(bigrams: Column, positions: Column) -> Column:
        return F.filter(
            positions, lambda pos: F.array_contains(bigrams, text_bigrams[pos])
        )

    def score_templates(candidate_positions: Column) -> Column:
        def score_template(template: Column) -> Column:
            return let(
                filter_positions(template["bigrams"], candidate_positions),
                lambda positions: _score_template_windows(
                    text_bigrams, positions, template, min_overlap_ratio
                ),
            )

        return F.flatten(F.transform(templates, score_template))

    vocabulary = F.array_distinct(F.flatten(templates["bigrams"]))
    all_positions = F.transform(text_bigrams, lambda _, pos: pos)
    return let(
        let(vocabulary, lambda bigrams: filter_positions(bigrams, all_positions)),
        score_templates,
    )


def _score_template_windows(
    text_bigrams: Column, positions: Column, template: Column, min_overlap_ratio: float
) -> Column:
    """Score each template-length window that covers enough of the ``positions`` where template bigrams occur.

    A text shorter than the template forms a single window. The best window sorts first, and ``first`` and
    ``last`` are a window's first and last matching positions.
    """
    template_bigrams = template["bigrams"]
    length = template["length"]
    min_overlap = F.ceil(min_overlap_ratio * F.size(template_bigrams)).cast("int")

    def score_windows_at(first_pos: Column, idx: Column) -> Column:
        def score_window(start: Column, window_bigrams: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                neg_dice = (
                    -2 * overlap / (F.size(window_bigrams) + F.size(template_bigrams))
                )
                last_pos = F.array_max(
                    F.filter(
                        F.slice(positions, idx + 1, length),
                        lambda pos: pos < start + length,
                    )
                )
                sort_keys = (
                    (overlap * neg_dice).alias("rank"),
                    neg_dice.alias("negated"),
                    template["license"].alias("license"),
                )
                return F.struct(
                    *sort_keys, first_pos.alias("first"), last_pos.alias("last")
                )

            return let(
                F.size(F.array_intersect(window_bigrams, template_bigrams)), build_match
            )

        def slice_and_score(start: Column) -> Column:
            return let(
                F.array_distinct(F.slice(text_bigrams, start + 1, length)),
                lambda bigrams: score_window(start, bigrams),
            )

        min_end = F.get(positions, idx + min_overlap - 1)
        min_start = F.greatest(
            F.get(positions, idx - 1) + 1, min_end - length + 1, F.lit(0)
        )
        max_start = F.least(
            first_pos, F.greatest(F.size(text_bigrams) - length, F.lit(0))
        )
        has_window = min_end.isNotNull() & (min_start <= max_start)
        return F.when(
            has_window, F.transform(F.sequence(min_start, max_start), slice_and_score)
        ).otherwise(F.array())

    return F.flatten(F.transform(positions, score_windows_at))


def _select_non_overlapping_matches(windows: Column) -> Column:
    """Greedily select non-overlapping windows, best first, and return their matches."""

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["first"] <= window["last"])
            & (window["first"] <= other["last"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(window)))

    selected = let(
        F.sort_array(windows),
        lambda ordered: F.aggregate(
            ordered, F.slice(ordered, 1, 0), append_if_disjoint
        ),
    )
    return F.transform(
        selected,
        lambda window: F.struct(
            *(window[name].alias(name) for name in ("negated", "license"))
        ),
    )


def _best_per_license(ordered: Column) -> Column:
    def get_best_match(name: Column, names: Column) -> Column:
        best_match = ordered[(F.array_position(names, name) - 1).cast("int")]
        return F.struct(name.alias("license"), (-best_match["negated"]).alias("dice"))

    return let(
        ordered["license"],
        lambda names: F.transform(
            F.array_distinct(names), lambda name: get_best_match(name, names)
        ),
    )
