"""Test the toxicity model's gradients, windowing and held-out accuracy. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    get_physical_plan,
    random_text,
    words,
)
from tests.support import frame, collect_rows
from tillhouse.llm import gru, queries, toxicity, toxicity_model
from tillhouse.llm.tables import read_table
from tillhouse.llm.toxicity_model import ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id bigint, toxic int"


def _text(seed: int, suffixes: str = "") -> str:
    """Generate non-toxic text and insert one synthetic insult per suffix character."""
    rng = random.Random(seed)
    tokens = words(seed, 20 + seed % 60)
    for suffix in suffixes:
        tokens.insert(rng.randrange(len(tokens)), f"zorg{suffix}")
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (seed, _text(seed, "abc"[: 2 + seed % 2] if seed % 5 == 0 else ""))
        for seed in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    rows += [(None, "x"), (301, None), (302, ""), rows[0]]
    labels += [(None, 1), (301, 0), (302, None), (999, 1), labels[0]]
    return toxicity.train(
        documents(spark, rows),
        frame(spark, LABELS_SCHEMA, *labels),
        training=TrainingConfig(epochs=2, steps=40),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.init_parameters(rng, 3, 2).items()
    }
    parameters = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 2, 3))
    weights = np.array([1.0, -2.0])
    mask = np.array([[1, 1], [1, 1], [1, 1], [1, 0], [1, 0]], float)
    gradients, d_inputs = gru.logits_with_gradients(parameters, inputs, mask)[1](
        weights
    )
    for values, gradient in [
        (inputs, d_inputs),
        *[(parameters[name], gradients[name]) for name in parameters],
    ]:
        for index in np.ndindex(values.shape):
            baseline = weights @ gru.logits(parameters, inputs, mask)
            values[index] += 1e-7
            numerical_gradient = (
                weights @ gru.logits(parameters, inputs, mask) - baseline
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("size", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(size):
    windows, _ = toxicity_model.build_windows(
        toxicity_model.tokenize(pa.array([" ".join(map(str, range(size)))]))
    )
    assert len(windows) >= 1 and set(windows.ravel()) - {-1} == set(range(size))
    assert all(
        any({word, word + 8} <= set(window) for window in windows.tolist())
        for word in range(size - 8)
    )


def test_detects_unseen_inflections_anywhere_in_text(spark, model):
    long_text = random_text(7, 60_000)
    non_toxic = [
        *EDGE_CASE_TEXTS,
        long_text,
        *[_text(seed) for seed in range(1000, 1030)],
    ]
    toxic = [
        f"{long_text} {_text(59, 'xyzxyz')}",
        "ZORGY,zorgx!",
        *[_text(seed, "xyz") for seed in range(1000, 1030)],
    ]
    rows = [*enumerate(non_toxic + toxic), (None, toxic[-1]), (1, toxic[-1])]
    scored = collect_in_input_order(
        toxicity.score(documents(spark, rows).withColumn("score", F.lit("old")), model)
    )
    assert [row["predicted"] for row in scored] == [0] * len(non_toxic) + [1] * (
        len(toxic) + 2
    )
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert (
        len({row["score"] for row in scored[-3:]})
        == len({row["score"] for row in scored[:3]})
        == 1
    )


def test_drop_toxic_scores_each_text_once_and_preserves_columns(spark, model):
    input_df = documents(spark, [(1, None), (2, "zorga zorgb")]).withColumn(
        "predicted", F.lit("own")
    )
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [
        (row["doc_id"], row["predicted"]) for row in collect_in_input_order(filtered_df)
    ] == [(1, "own")]


def test_serialization_round_trip_preserves_scores(model):
    texts = pa.array([_text(1), _text(2, "a")])
    assert (
        ToxicityModel.from_bytes(model.to_bytes()).scores(texts).tolist()
        == model.scores(texts).tolist()
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained = toxicity.train(documents(spark, []), frame(spark, LABELS_SCHEMA))
    assert (
        untrained.scores(pa.array([*EDGE_CASE_TEXTS, random_text(1, 500)])).max() < 0.5
    )
    assert toxicity.score(documents(spark, []), untrained).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_extract):
    scored_df = queries.toxicity_scores(spark, medium_extract).filter("held_out")
    outcomes = collect_rows(
        scored_df.join(read_table(spark, medium_extract, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert np.mean([predicted for toxic, predicted in outcomes if toxic == 1]) >= 0.8
    assert np.mean([predicted for toxic, predicted in outcomes if toxic == 0]) <= 0.03
