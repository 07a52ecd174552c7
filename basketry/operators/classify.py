"""Labelled image tensors: shape checks, normalization, a dense classifier and scoring.

Images are flat channel-major ``array<float>`` columns.  Normalization and argmax are array
expressions (``transform``, ``array_max``) evaluated inside the JVM; the classifier is Spark
ML's multilayer perceptron over the normalized values, trained with cross-entropy loss.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHAPE = (3, 32, 32)
N_CLASSES = 10
HIDDEN = (120, 84)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tensor_size(shape=SHAPE) -> int:
    n = 1
    for s in shape:
        n *= s
    return n


def rejection_reason(pixels, label, shape=SHAPE, n_classes: int = N_CLASSES) -> Column:
    """Why a row fails the shape check: null pixels, wrong size, missing label; else null."""
    p, y = _c(pixels), _c(label)
    return (
        F.when(p.isNull(), F.lit("null pixels"))
        .when(F.size(p) != tensor_size(shape), F.lit("wrong size"))
        .when(y.isNull() | (y < 0) | (y >= n_classes), F.lit("missing label"))
    )


def normalize_tensor(pixels, scale: float = 255.0, mean: float = 0.5, std: float = 0.5) -> Column:
    """Each value x to (x / scale - mean) / std, element by element, as floats."""
    return F.transform(_c(pixels), lambda x: ((x / F.lit(scale) - F.lit(mean)) / F.lit(std)).cast("float"))


def argmax_class(scores) -> Column:
    """0-based index of the largest score; the first index wins ties."""
    s = _c(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def fit_classifier(df: DataFrame, pixels: str = "pixels", label: str = "label", hidden=HIDDEN,
                   n_classes: int = N_CLASSES, max_iter: int = 100, seed: int = 1) -> MultilayerPerceptronClassificationModel:
    """Feed-forward network [inputs, *hidden, n_classes] with softmax output and cross-entropy loss."""
    data = df.select(array_to_vector(F.col(pixels)).alias("features"), F.col(label).cast("double").alias("label"))
    n_inputs = len(df.select(pixels).first()[0])
    mlp = MultilayerPerceptronClassifier(layers=[n_inputs, *hidden, n_classes], maxIter=max_iter, seed=seed,
                                         featuresCol="features", labelCol="label")
    return mlp.fit(data)


def class_probabilities(model, df: DataFrame, pixels: str = "pixels") -> DataFrame:
    """Append ``probs`` (array of class probabilities) from a fitted classifier."""
    scored = model.transform(df.withColumn("features", array_to_vector(F.col(pixels))))
    return scored.withColumn("probs", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def row_cross_entropy(probs, label) -> Column:
    """-ln p(true class) per row, with the probability floored at 1e-300."""
    return -F.log(F.greatest(F.element_at(_c(probs), _c(label) + 1), F.lit(1e-300)))


def usable_tensor(pixels, shape=SHAPE) -> Column:
    """Whether an array has exactly the values of one tensor, all of them finite."""
    p = _c(pixels)
    finite = F.forall(p, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(p) == tensor_size(shape)) & finite, F.lit(False))


def score_batches(pixels, predict: Callable[[np.ndarray], np.ndarray], shape=SHAPE, batch_size: int = 256) -> Column:
    """Class scores of normalized tensors by a caller's function from a batch (rows × values) to scores (rows × classes).

    The function travels to the executors and runs on Arrow batches of at most ``batch_size`` tensors.
    """
    scorer = predict_batch_udf(lambda: predict, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size, input_tensor_shapes=[[tensor_size(shape)]])
    return scorer(_c(pixels))


def first_near_best(scores, tolerance: float) -> Column:
    """0-based index of the first score that is within ``tolerance`` of the largest."""
    s = _c(scores)
    return (F.array_position(F.transform(s, lambda x: x >= F.array_max(s) - tolerance), F.lit(True)) - 1).cast("int")
