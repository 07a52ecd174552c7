"""Several-driver regression, batch scoring with a caller's model and forecasts of incomplete rows."""

import math

import numpy as np
import pytest

from basketry.operators import classify
from basketry.operators.regression import fit_linear_terms
from basketry.plans import brakes, images


def fitted(spark, values, columns):
    df = spark.createDataFrame([tuple(map(float, r)) for r in values], ", ".join(f"{c} double" for c in columns))
    return {r.term: r for r in fit_linear_terms(df, columns[0], columns[1:]).collect()}


def test_regression_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.c_[rng.normal(2e5, 300, 400), rng.normal(0, 1e-3, 400), rng.integers(0, 2, 400)]
    y = 5 + x @ [0.01, 2000, -3] + rng.normal(0, 2, 400)
    got = fitted(spark, [*np.c_[y, x], [float("nan"), 1, 1, 1], [1, float("inf"), 1, 1]], ["y", "a", "b", "c"])
    ones = np.c_[np.ones(400), x]
    scaled = ones / np.abs(ones).max(axis=0)
    best, *_ = np.linalg.lstsq(scaled, y, rcond=None)
    variance = ((y - scaled @ best) ** 2).sum() / (400 - 4)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(scaled.T @ scaled))) / np.abs(ones).max(axis=0)
    for term, c, e in zip(["intercept", "a", "b", "c"], best / np.abs(ones).max(axis=0), errors):
        assert got[term].coefficient == pytest.approx(c, rel=1e-6) and got[term].std_error == pytest.approx(e, rel=1e-6) and got[term].n == 400


@pytest.mark.parametrize("make", [lambda a, b: (a, b, a + 2 * b), lambda a, b: (a, b, 7 + 0 * a), lambda a, b: (a[:4], b[:4], (a * b)[:4])])
def test_regression_without_one_solution_is_null(spark, make):
    a, b = np.random.default_rng(1).normal(size=(2, 50))
    x = np.c_[make(a, b)]
    got = fitted(spark, np.c_[x.sum(axis=1) ** 2, x], ["y", "a", "b", "c"])
    assert all(r.coefficient is None and r.std_error is None and r.n == len(x) for r in got.values()) and len(got) == 4


def test_batch_scores_equal_brute_force_at_any_batch_size(spark, tmp_path):
    rng = np.random.default_rng(7)
    pixels = rng.integers(0, 256, (9, classify.tensor_size())).astype(float)
    pixels[0] = 127.5  # all scores are 0: the lowest class wins
    rows = [(i, "test" if i % 2 else "train", None if i == 3 else i, p.tolist()) for i, p in enumerate(pixels)]
    odd = [(20, "test", 1, None), (21, "test", 1, [1.0] * 5), (22, "test", 1, [math.inf] * 3072), (23, "test", 1, [None] * 3072), (24, "test", 1, [math.nan] * 3072)]
    table = spark.createDataFrame(rows + odd, "image_id long, split string, label int, pixels array<float>")
    weights = [[(i + 1) * (c + 1) % 13 - 6 for i in range(3072)] for c in range(10)]
    scores = (pixels / 255 - 0.5) / 0.5 @ np.array(weights).T
    for size in (2, 256):
        got = {r.image_id: r for r in images.score_with_model(spark, table.repartition(size % 5 + 1), images.periodic_weights, str(tmp_path / str(size)), batch_size=size).collect()}
        assert sorted(got) == list(range(9)) and got[0].prediction == 0 and got[3].label is None
        assert all(got[i].prediction == int(np.argmax(s >= s.max() - 0.001)) and got[i].score == pytest.approx(s.max(), abs=0.01) for i, s in enumerate(scores))


def test_only_labels_are_quoted_in_the_csv_file(spark, tmp_path):
    runs = spark.createDataFrame([("run-1", 8, None), ('a "b", c', 9, 4)], "run_label string, speed int, dist int").coalesce(1)
    brakes.write_brake_csv(runs, str(tmp_path / "csv"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "csv")).collect()] == [",speed,dist", '"run-1",8,', '"a \\"b\\", c",9,4']
    read = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "csv"))
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, runs.collect()))
