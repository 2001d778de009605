"""Toxicity scoring with gradient-boosted trees over dense text features, with isotonic calibration.

Apart from a short list of English insults, the lexicon is learned from the labels, so it covers the
languages in the labelled data. Training features use leave-one-out lexicon strengths to avoid target
leakage, which would make the trees rely too heavily on the lexicon for unseen texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.functions.hashing import uniform
from tallyray.kernels.arrays import to_list_array
from tallyray.llm.batches import (
    arrow_struct_column,
    group_into_lists,
    run_starts,
    split_words,
)
from tallyray.llm.frames import (
    text_digest,
    unique_column_name,
    text_or_empty,
    workspace,
)
from tallyray.operators.tasks import draw_sample
from tallyray.sources import storage

# Common English insults.
INSULTS = """asshole bastard bitch crap cretin damn dumb dumbass fuck fucking idiot idiots imbecile jerk loser
losers moron morons pathetic scum scumbag shit stupid ugly worthless""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """you your you're yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous
votre tú tus usted ustedes vosotros""".split()

# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Word strength thresholds. Strength ranges from 0 (no more frequent in toxic texts than in others) to 1.
WEAK, CLEAR, STRONG = 0.15, 0.3, 0.55
PROXIMITY_WINDOW = 4
THRESHOLD = 0.5

FEATURES = (
    "listed_density",
    "weak_density",
    "clear_density",
    "strong_density",
    "offensive_density",
    "second_person_density",
    "offence_near_second_person",
    "capital_words",
    "exclamations",
    "punctuation",
    "obfuscated_words",
    "obfuscated_offences",
    "distinct_offences",
    "log_words",
)

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_CALIBRATION_FRACTION = 0.25

# Each word has three strengths: leave-one-out for clean and for toxic training texts, and full-sample for unseen texts.
_STRENGTH_COLUMNS = ("without_clean", "without_toxic", "strength")
_UNSEEN_TEXT_VIEW = 2


def normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase tokens and undo obfuscation such as ``1d10t``, ``i.d.i.o.t`` or ``idiooot``.

    Returns the normalized tokens and a mask of those that were obfuscated.
    """
    normalized = pc.utf8_lower(pc.utf8_trim(tokens, _EDGE_PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(
        normalized, rf"\pL[^\pL\pM'’-]|[^\pL\pM'’-]\pL|{_REPEATED_LETTER_PATTERN}"
    )
    deobfuscated = normalized.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    for letter in string.ascii_lowercase:
        deobfuscated = pc.replace_substring_regex(
            deobfuscated, f"{letter}{{3,}}", letter
        )
    deobfuscated = pc.replace_substring_regex(deobfuscated, r"[^\pL\pM]", "")
    return pc.replace_with_mask(
        normalized, is_obfuscated, deobfuscated
    ), _to_numpy_mask(is_obfuscated)


def extract_text_features(
    texts: pa.Array, views: np.ndarray, lexicon: pa.Table
) -> np.ndarray:
    """Compute the ``FEATURES`` of each text. ``views`` holds the index of the strength column to use per text."""
    tokens, token_ids, text_ids = split_words(texts)
    normalized, is_obfuscated = normalize_tokens(tokens)
    n_words = np.bincount(text_ids, minlength=len(texts))

    lexicon_indices = (
        pc.index_in(normalized, lexicon["word"].combine_chunks())
        .fill_null(len(lexicon))
        .to_numpy()
    )
    strength_lookup = np.stack(
        [np.append(lexicon[name].to_numpy(), 0) for name in _STRENGTH_COLUMNS]
    )
    strength = strength_lookup[views[text_ids], lexicon_indices[token_ids]]
    is_insult, is_pronoun = (
        _to_numpy_mask(pc.is_in(normalized, pa.array(words)))[token_ids]
        for words in (INSULTS, SECOND_PERSON)
    )
    is_offensive = is_insult | (strength >= CLEAR)
    offence_indices = np.flatnonzero(is_offensive)
    pronoun_indices = np.flatnonzero(is_pronoun)
    # Pad the positions between texts so that the proximity window never crosses a text boundary.
    offence_pos, pronoun_pos = (
        indices + text_ids[indices] * PROXIMITY_WINDOW
        for indices in (offence_indices, pronoun_indices)
    )
    is_near_pronoun = np.searchsorted(
        pronoun_pos, offence_pos + PROXIMITY_WINDOW, "right"
    ) > np.searchsorted(pronoun_pos, offence_pos - PROXIMITY_WINDOW)
    token_lengths = pc.utf8_length(tokens).to_numpy()

    word_selectors = [
        is_insult,
        *(strength >= threshold for threshold in (WEAK, CLEAR, STRONG)),
        offence_indices,
        pronoun_indices,
        offence_indices[is_near_pronoun],
        (_to_numpy_mask(pc.utf8_is_upper(tokens)) & (token_lengths > 2))[token_ids],
        _to_numpy_mask(pc.ends_with(tokens, "!"))[token_ids],
        (pc.utf8_length(normalized).to_numpy() < token_lengths)[token_ids],
        is_obfuscated[token_ids],
        offence_indices[is_obfuscated[token_ids[offence_indices]]],
    ]
    densities = [
        np.bincount(text_ids[selector], minlength=len(texts)) / np.maximum(n_words, 1)
        for selector in word_selectors
    ]
    distinct_offence_text_ids = np.unique(
        text_ids[offence_indices] * len(tokens) + token_ids[offence_indices]
    ) // max(len(tokens), 1)
    return np.column_stack(
        [
            *densities,
            np.bincount(distinct_offence_text_ids, minlength=len(texts)),
            np.log1p(n_words),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, GBT classifier and calibrator.

    If the training labels had fewer than two classes, only ``toxic_share`` is set and is used as a constant score.
    """

    toxic_share: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with the probability that ``text`` is toxic. Null text is scored as an empty string."""
        if self.trees is None:
            return docs.withColumn(output_col, F.lit(self.toxic_share))
        # Nest the input columns in a struct to avoid name collisions with the columns MLlib adds.
        features_df = docs.drop(output_col).select(
            F.struct("*").alias("row"),
            _feature_vector(self.lexicon, F.lit(_UNSEEN_TEXT_VIEW)),
        )
        return self.calibration.transform(
            _predict_margins(self.trees, features_df)
        ).select("row.*", F.col("calibrated").alias(output_col))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        if self.trees is not None:
            spark.createDataFrame(self.lexicon).write.parquet(f"{path}/lexicon")
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        spark.range(1).select(
            F.lit(self.toxic_share).alias("toxic_share")
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        toxic_share = spark.read.parquet(f"{path}/summary").first().toxic_share
        if not storage.exists(spark, f"{path}/trees"):
            return cls(toxic_share)
        lexicon = spark.read.parquet(f"{path}/lexicon").toArrow()
        gbt_model = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            toxic_share,
            lexicon,
            gbt_model,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = 100_000,
    max_lexicon_words: int = 20_000,
    n_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the full texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Samples at most ``max_train_rows`` labelled ids by hash and keeps the ``max_lexicon_words`` strongest
    words. Texts are deduplicated, a text or id with conflicting labels counts as toxic, and null ids and
    other label values are ignored. A quarter of the texts is held out for calibration. If either split
    would lack a class, all texts are used for both training and calibration.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        draw_sample(valid_labels, "doc_id", valid_labels.count(), max_train_rows, seed)
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    with workspace(docs.sparkSession) as store:
        by_digest = labelled_docs.groupBy(text_digest().alias("digest"))
        texts = store(
            by_digest.agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        )
        toxic_share = texts.agg(F.avg("toxic")).first()[0] or 0.0
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)
        lexicon = _learn_lexicon(texts, toxic_share, max_lexicon_words)
        is_calibration = (
            uniform(seed, "calibration", "digest") < _CALIBRATION_FRACTION
        ).alias("calibrates")
        features_df = store(
            texts.select(
                "digest",
                "toxic",
                is_calibration,
                _feature_vector(lexicon, F.col("toxic")),
            )
        )
        # The features are only a few megabytes. A single sorted partition makes training reproducible on any cluster.
        train_df = calibration_df = features_df = features_df.coalesce(
            1
        ).sortWithinPartitions("digest")
        if features_df.select("toxic", "calibrates").distinct().count() == 4:
            train_df, calibration_df = features_df.filter(
                "not calibrates"
            ), features_df.filter("calibrates")
        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=n_trees,
            maxDepth=3,
            maxBins=128,
            stepSize=0.2,
            seed=seed,
        )
        gbt_model = gbt.fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="margin", labelCol="toxic", predictionCol="calibrated"
        )
        return ToxicityModel(
            toxic_share,
            lexicon,
            gbt_model,
            isotonic.fit(_predict_margins(gbt_model, calibration_df)),
        )


def _learn_lexicon(texts: DataFrame, toxic_share: float, max_words: int) -> pa.Table:
    def extract_distinct_words(batch: pa.RecordBatch) -> list[pa.Array]:
        tokens, token_ids, text_ids = split_words(batch["text"])
        normalized = normalize_tokens(tokens)[0].dictionary_encode()
        text_word_pairs = np.sort(
            text_ids << 32 | normalized.indices.to_numpy()[token_ids]
        )
        text_word_pairs = text_word_pairs[run_starts(text_word_pairs)]
        return [
            group_into_lists(
                normalized.dictionary.take(text_word_pairs & 0xFFFFFFFF),
                np.bincount(text_word_pairs >> 32, minlength=len(batch)),
            )
        ]

    def compute_strength(n_toxic: Column, n: Column) -> Column:
        """Return the Wilson lower bound (z = 2) of a word's toxic share, rescaled so the overall share maps to 0."""
        lower_bound = (n_toxic + 2 - 2 * F.sqrt(n_toxic * (n - n_toxic) / n + 1)) / (
            n + 4
        )
        return (lower_bound - toxic_share) / (1 - toxic_share)

    words = texts.select(
        "toxic",
        arrow_struct_column(
            extract_distinct_words, "words array<string>", text=F.col("text")
        ).alias("used"),
    )
    occurrences = words.select("toxic", F.explode("used.words").alias("word"))
    counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )
    n_toxic, n = F.col("toxic"), F.col("n")
    strength_exprs = (
        compute_strength(n_toxic, n - 1),
        compute_strength(F.greatest(n_toxic - 1, F.lit(0)), n - 1),
        compute_strength(n_toxic, n),
    )
    scored_words = (
        counts.filter("n > 1 and word != ''")
        .withColumns(dict(zip(_STRENGTH_COLUMNS, strength_exprs)))
        .fillna(0.0)
    )
    candidates = scored_words.filter(F.greatest(*_STRENGTH_COLUMNS) >= WEAK)
    return (
        candidates.orderBy(F.desc("strength"), "word")
        .limit(max_words)
        .select("word", *_STRENGTH_COLUMNS)
        .toArrow()
    )


def _feature_vector(lexicon: pa.Table, view: Column) -> Column:
    def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_list_array(
                extract_text_features(batch["text"], batch["view"].to_numpy(), lexicon)
            )
        ]

    features = arrow_struct_column(
        extract_features, "values array<double>", text=text_or_empty(), view=view
    )
    return array_to_vector(features["values"]).alias("features")


def _predict_margins(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
