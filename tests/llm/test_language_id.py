"""Tests for the GRU's gradients and its accuracy on held-out texts in synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from tapewire.llm import language_id
from tapewire.llm.gru import PADDING_ID, ByteGru
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    documents,
    generate_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

# The first two languages use the same characters and differ only in character order.
LANGUAGES = {
    "forth": SYLLABLES,
    "back": [syllable[::-1] for syllable in SYLLABLES],
    "east": "ко ра ни сто ви да".split(),
}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, rng)
    input_ids = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    input_ids[4:, 0] = PADDING_ID

    def compute_loss() -> float:
        label_probs = network.probabilities(input_ids)[:, labels, np.arange(6)]
        return -np.log(label_probs[input_ids != PADDING_ID].astype(float)).mean()

    for weight, gradient in zip(network.weights, network.gradients(input_ids, labels)):
        for _ in range(5):
            perturbation = rng.normal(0, 0.01, weight.shape).astype(np.float32)
            weight += perturbation
            loss_plus = compute_loss()
            weight -= 2 * perturbation
            loss_minus = compute_loss()
            weight += perturbation
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (gradient * perturbation).sum(), rel=0.02, abs=3e-7
            )


def test_gru_ignores_padding_and_is_bidirectional():
    network = ByteGru(2, 4, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1], [2], [3]]))
    padded = network.probabilities(np.array([[1], [2], [3], [PADDING_ID]]))
    assert np.allclose(unpadded, padded[:3]) and not padded[3].any()
    for modified_ids in ([[9], [2], [3]], [[1], [2], [9]]):
        assert not np.allclose(
            unpadded[1], network.probabilities(np.array(modified_ids))[1]
        )


def test_classifies_held_out_edge_case_and_long_texts(spark):
    langs = [*LANGUAGES] * 30
    texts = [generate_text(n, 80, LANGUAGES[lang]) for n, lang in enumerate(langs)]
    training_docs = documents(
        spark,
        [*texts, None, "123", "unlabelled"],
        langs=[*langs, "void", "digits", None],
    )
    model = language_id.fit_language_model(training_docs)
    assert model.languages == sorted(LANGUAGES)

    cases = [
        (generate_text(-n, 12, LANGUAGES[lang]), lang)
        for n, lang in enumerate(langs, 1)
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12345 ... 😀")]
    cases += [
        (
            generate_text(0, 2_000, LANGUAGES["back"]) + generate_text(0, 60_000),
            "forth",
        ),
        (generate_text(0, 20).upper(), "forth"),
    ]
    docs = with_clashing_columns(documents(spark, [text for text, _ in cases]))
    rows = collect_sorted(language_id.identify_languages(docs, model))
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = language_id.fit_language_model(documents(spark, []))
    assert (
        language_id.identify_languages(documents(spark, ["word"]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert language_id.identify_languages(documents(spark, []), model).collect() == []
