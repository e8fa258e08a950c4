"""Test the GRU toxicity classifier's gradients and predictions. The insults are made-up words."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import gru
from claimloom.llm.toxicity import drop_toxic, toxicity, train_toxicity_model
from tests.llm.corpora import collect_row_counts, documents, make_edge_case_rows, prose

INSULTS = ("grobnik", "snarfle", "vextrop")


def insulting(rng: random.Random, words: int) -> str:
    tokens = prose(rng, words).split() + rng.choices(INSULTS, k=2)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(rng, rng.randint(5, 150)))
        for n in range(500)
    ]
    labels = [(n, int((n % 5 == 0) != (rng.random() < 0.03))) for n in range(500)]
    labels += [(None, 1), (7, None), (-1, 1), (-2, 0), (-7, 0), (9999, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: a.astype(float) for name, a in gru.init_parameters(4, 3, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 4))
    logit_grads = np.array([0.7, -1.3])
    mask = np.arange(5)[:, None] < [5, 3]
    param_grads, input_grads = gru.forward(parameters, inputs, mask, learning=True)[1](
        logit_grads
    )
    pairs = [
        (inputs, input_grads),
        *[(parameters[name], param_grads[name]) for name in parameters],
    ]
    for array, gradient in pairs:
        direction = 1e-6 * rng.normal(size=array.shape)
        losses = []
        for step in (1, -2):
            array += step * direction
            losses.append(gru.forward(parameters, inputs, mask)[0] @ logit_grads)
        array += direction
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_classifies_unseen_texts_despite_label_noise(model):
    rng = random.Random(10)
    toxic_texts = [insulting(rng, rng.randint(3, 400)) for _ in range(200)]
    clean_texts = [prose(rng, rng.randint(3, 400)) for _ in range(200)]
    assert (model.score(pa.array(toxic_texts)) >= 0.5).mean() >= 0.98
    assert (model.score(pa.array(clean_texts)) < 0.5).mean() >= 0.98


def test_detects_insult_at_every_position_and_at_end_of_long_text(model):
    rng = random.Random(11)
    words = prose(rng, 130).split()
    texts = [" ".join([*words[:i], "GROBNIK!", *words[i:]]) for i in range(131)]
    assert model.score(pa.array([*texts, prose(rng, 90_000) + " snarfle"])).min() >= 0.5


def test_batch_scores_match_individual_scores(model):
    texts = [prose(random.Random(n), n) for n in range(60)]
    individual_scores = [model.score(pa.array([text]))[0] for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, rel=1e-4)


@pytest.mark.parametrize("size", [10, 700, 3000])
def test_chunking_preserves_window_logits_and_scores(model, size):
    def compute_window_logits(text):
        windows = model.cut(pa.array([text]))
        return model.window_logits(windows, model.word_inputs(windows))

    rng = random.Random(size)
    texts = [
        f"{insulting(rng, 900)}{' ' * 5000}{'a' * 5000} {prose(rng, n)}"
        for n in (0, 20, 555)
    ]
    for text in texts:
        first, *rest = map(compute_window_logits, model.passages(text, size))
        combined_logits = np.concatenate([first, *[logits[1:] for logits in rest]])
        assert rest and combined_logits == pytest.approx(
            compute_window_logits(text), abs=1e-4
        )
    mixed_batch = pa.array([*texts, "", "-" * 5000, "short"])
    assert model.score(mixed_batch, size) == pytest.approx(
        model.score(mixed_batch), rel=1e-4
    )


def test_scores_long_text_within_memory_limit(model):
    text = pa.array([" ".join([prose(random.Random(12), 10_000)] * 100) + " snarfle"])
    tracemalloc.start()
    try:
        assert model.score(text)[0] >= 0.5
        assert tracemalloc.get_traced_memory()[1] < 10 * text.nbytes
    finally:
        tracemalloc.stop()


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (-7, "you vextrop snarfle")])
    assert collect_row_counts(drop_toxic(docs_df, model), "doc_id", "text") == Counter(
        make_edge_case_rows()
    )
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_training_handles_empty_or_single_class_labels(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert sorted(docs_df.select("doc_id", toxicity(model)).collect()) == [
        (1, score),
        (2, 0),
    ]
