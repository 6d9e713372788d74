"""Language labels: gradients against finite differences, and what small and large tables teach."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stagewise.llm import language_id


def test_gradients_equal_finite_differences():
    random = np.random.default_rng(1)
    model = language_id.LanguageModel(["aa", "bb", "cc"], hidden=3)
    codes, truth = random.integers(0, 256, (9, 5)), np.array([0, 1, 2, 1, 0])

    def loss() -> float:
        return float(-np.log(model.positions(codes)[:, truth, np.arange(5)]).mean())

    for weights, slopes in zip(model.weights, model.gradients(codes, truth)):
        for place in np.argsort(-np.abs(slopes), axis=None)[:4]:
            at, kept = np.unravel_index(place, weights.shape), weights.flat[place]
            weights[at] = kept + 0.01
            above = loss()
            weights[at] = kept - 0.01
            below, weights[at] = loss(), kept
            assert (above - below) / 0.02 == pytest.approx(slopes[at], rel=0.03, abs=2e-4)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_documents_are_named_right(spark, size):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{size}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    judged = docs.where(language_id.held_out() & docs.lang.isNotNull())
    found = language_id.identify_languages(judged, model).where("lang_pred != 'und'").join(judged, "doc_id")
    assert found.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.95
