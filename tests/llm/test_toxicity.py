"""Tests for toxicity feature extraction and held-out accuracy. The insults are synthetic test data."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyray.llm import jobs
from tallyray.llm.toxicity import (
    FEATURES,
    ToxicityModel,
    fit_toxicity_model,
    extract_text_features,
)
from tallyray.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import assert_rows, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_features_match_known_values():
    lexicon = pa.table(
        {
            "word": ["grobnik"],
            "without_clean": [0.6],
            "without_toxic": [0.2],
            "strength": [0.4],
        }
    )
    texts = pa.array(
        ["", "You are an ID1OT! so very very very stuuupid, grobnik", "you", "grobnik"]
    )
    empty, insult, _, labeled = (
        dict(zip(FEATURES, row))
        for row in extract_text_features(texts, np.array([2, 2, 2, 1]), lexicon)
    )
    assert not any(empty.values())
    expected_counts = [2, 1, 1, 0, 3, 1, 1, 1, 1, 2, 2, 2]
    assert list(insult.values()) == pytest.approx(
        [*np.divide(expected_counts, 10), 3, math.log(11)]
    )
    assert (labeled["weak_density"], labeled["clear_density"]) == (1, 0)


def test_learns_unlisted_insult_and_reloaded_model_gives_same_scores(spark, tmp_path):
    def make_text(seed):
        return " ".join(random_words(seed, 30) + ["grobnik"] * (seed % 4 == 0))

    labels = [(seed, int(seed % 4 == 0)) for seed in range(120)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (-1, 0), (999, 1)]
    docs = documents(
        spark,
        [
            *((seed, make_text(seed)) for seed in range(160)),
            *EDGE_CASE_DOCS,
            (501, " ".join(random_words(1, 200_000))),
        ],
    )
    model = fit_toxicity_model(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        max_train_rows=110,
        n_trees=3,
    )
    model.save(spark, f"{tmp_path}/model")
    scores = model.score(docs).select("doc_id", "features", "score").collect()
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert_rows(loaded_model.score(docs).select("doc_id", "features", "score"), scores)
    assert all(0 <= row.score <= 1 and row.features == "mine" for row in scores)
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == list(
        range(0, 160, 4)
    )
    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns and clean_df.count() == 121 + len(
        EDGE_CASE_DOCS
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(-4, 0)], 0.0), ([(-4, 1)], 1.0)]
)
def test_score_falls_back_to_class_prior_with_fewer_than_two_classes(
    spark, labels, score
):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = fit_toxicity_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {score}


@pytest.mark.slow
def test_held_out_scores_on_generated_documents_are_accurate_and_calibrated(
    spark, data
):
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(data("sf0.1"), "labels")}
    rows = [
        row
        for row in jobs.score_toxicity(spark, data("sf0.1"))
        .filter("held_out")
        .collect()
        if row.doc_id in labels
    ]
    actual, score, predicted = np.array(
        [(labels[row.doc_id], row.score, row.predicted) for row in rows]
    ).T
    assert 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum()) >= 0.9
    assert np.mean((score - actual) ** 2) < 0.02
