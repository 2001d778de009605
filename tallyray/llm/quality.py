"""Quality rules in SQL functions alone: counts inside each text, and boilerplate lines across a host's texts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.llm.frames import (
    left_join_results,
    broadcast_if_small,
    let,
    text_digest,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from tallyray.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate on a host, and when too little of a document is left without such lines.

    A line may occur in ``max_documents`` documents. Small hosts never get there, so beyond
    ``always_allowed`` documents it may also not exceed ``max_share`` of the host's. A document is depleted
    if less than ``min_kept_share`` of the characters in its lines remain.
    """

    max_documents: int = 20
    always_allowed: int = 3
    max_share: float = 0.05
    min_kept_share: float = 0.3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of each whole text, all 0 for a null or empty one, and ``base_failed``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in any five-word window that the text holds twice or
    more. A text fails with fewer than ``MIN_WORDS`` words, or with over ``MAX_REPEAT_PERCENT`` of them repeated.
    """

    def count(words: Column) -> Column:
        lines = F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
            let(
                lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded))
            ),
            let(_window_hashes(words), _count_repeated_words),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, counts)
            )
        )

    counted = with_struct_fields(
        docs,
        let(F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), count),
        STATISTICS,
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text``, the text without its host's boilerplate lines, ``n_lines_removed`` and ``depleted``.

    Lines are compared by their letters and digits, whatever the case, with all numbers alike; lines
    without either always stay. Rows with the same text are one document, so copies and repeated rows
    don't turn their own lines into boilerplate. Null is a host like any other. A null or empty text
    has an empty ``clean_text`` and, having lost nothing, is not depleted.
    """
    key = F.struct(F.col(host).alias("host"), text_digest().alias("digest"))
    site = F.struct("key.host").alias("site")
    described = F.transform(F.split(text_or_empty(), "\n"), _line_metadata)
    with workspace(docs.sparkSession) as store:
        texts = store(
            docs.select(key.alias("key"), described.alias("lines")).dropDuplicates(
                ["key"]
            )
        )
        hosts = texts.groupBy(site).agg(F.count("*").alias("n_documents"))
        mentions = texts.select(
            site, F.explode(F.array_distinct("lines.line")).alias("line")
        )
        counts = (
            mentions.dropna()
            .groupBy("site", "line")
            .count()
            .filter(F.col("count") > limits.always_allowed)
        )
        limit = F.least(
            F.lit(limits.max_documents), limits.max_share * F.col("n_documents")
        )
        above = counts.join(broadcast_if_small(store(hosts)), "site").filter(
            F.col("count") > limit
        )
        frequent = store(above.select("site", "line"))

        lines = texts.select("key", site, F.inline("lines"))
        removals = materialize(
            lines.join(broadcast_if_small(frequent), ["site", "line"], "left_semi")
            .groupBy("key")
            .agg(
                F.struct(
                    F.collect_list("line_no").alias("lines"),
                    F.sum("chars").alias("chars"),
                ).alias("clean_text")
            )
        )
    # The findings and the text's size arrive under the names of the results that replace them, so no name can clash.
    sized = docs.withColumn(
        "depleted", F.length(F.replace(text_or_empty(), F.lit("\n")))
    )
    found = left_join_results(sized, removals, key)
    removed = F.col("clean_text")
    chars = F.col("depleted")
    return found.withColumns(
        {
            "clean_text": F.when(removed.isNull(), text_or_empty()).otherwise(
                _remove_lines(removed["lines"])
            ),
            "n_lines_removed": F.coalesce(
                F.array_size(removed["lines"]), F.lit(0)
            ).cast("bigint"),
            "depleted": chars - F.coalesce(removed["chars"], F.lit(0))
            < limits.min_kept_share * chars,
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add the columns of both rules above, and ``kept`` for documents that neither fail nor are depleted."""
    judged = with_text_statistics(remove_frequent_lines(docs, host, limits))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def _window_hashes(words: Column) -> Column:
    openers = F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))
    return F.transform(
        openers,
        lambda word, at: F.xxhash64(
            word, *(words[at + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting brings equal windows together. Each then covers its words up to the start of the next repeated one."""

    def repeated_places(ordered: Column) -> Column:
        def has_twin(this: Column, at: Column) -> Column:
            previous, following = (
                F.get(ordered, at + step)["window"] for step in (-1, 1)
            )
            return (previous == this["window"]) | (following == this["window"])

        return F.sort_array(F.filter(ordered, has_twin)["place"])

    def covered(places: Column) -> Column:
        steps = F.transform(
            places,
            lambda place, at: F.least(
                F.get(places, at + 1) - place, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("place"))
    )
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        repeats, let(let(F.sort_array(placed), repeated_places), covered)
    ).otherwise(0)


def _line_metadata(line: Column, at: Column) -> Column:
    plain = F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{Nd}]+", ""), r"\p{Nd}+", "0"
    )
    hashed = let(plain, lambda letters: F.when(letters != "", F.xxhash64(letters)))
    return F.struct(
        hashed.alias("line"), at.alias("line_no"), F.length(line).alias("chars")
    )


def _remove_lines(numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(remaining, lambda at: lines[at]), "\n")

    return let(F.split(text_or_empty(), "\n"), rejoin)
