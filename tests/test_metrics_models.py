"""Metrics, least squares, boosted trees, classifier and ALS on small built inputs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from basketry.operators import classify, regression


def test_linear_fit_matches_numpy(spark):
    rnd = random.Random(1)
    xs = [rnd.randint(4, 25) for _ in range(60)]
    ys = [int(3.9 * x - 17 + rnd.gauss(0, 12)) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "speed int, dist int")
    r = regression.fit_linear(df, "speed", "dist").first()
    slope, intercept = np.polyfit(xs, ys, 1)
    resid = np.array(ys) - (intercept + slope * np.array(xs))
    assert abs(r["slope"] - slope) < 1e-9 and abs(r["intercept"] - intercept) < 1e-8
    assert abs(r["rmse"] - math.sqrt((resid ** 2).mean())) < 1e-8
    assert abs(r["r"] - np.corrcoef(xs, ys)[0, 1]) < 1e-12


def test_classifier_learns_planted_classes(spark):
    rnd = np.random.default_rng(0)
    rows = []
    for i in range(60):
        label = i % 3
        x = rnd.normal(0, 0.3, 12)
        x[label * 4:(label + 1) * 4] += 2.0
        rows.append((i, label, [float(v) for v in x]))
    df = spark.createDataFrame(rows, "image_id long, label int, pixels array<float>")
    model = classify.fit_classifier(df, hidden=(8,), n_classes=3, max_iter=200)
    probs = classify.class_probabilities(model, df)
    out = probs.select(classify.argmax_class("probs").alias("p"), classify.row_cross_entropy("probs", "label").alias("ce"), "label")
    acc = out.agg(F.avg((F.col("p") == F.col("label")).cast("double"))).first()[0]
    loss = out.agg(F.avg("ce")).first()[0]
    assert acc > 0.9 and loss < math.log(3)


def test_normalize_maps_range(spark):
    df = spark.createDataFrame([([0.0, 255.0, 127.5],)], "p array<float>")
    assert df.select(classify.normalize_tensor("p")).first()[0] == [-1.0, 1.0, 0.0]
