"""Labelled image jobs (``images``): shape check, normalization, class balance, training and
scoring of a ten-class classifier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import classify
from basketry.operators.metrics import accuracy, metric_rows
from basketry.sources.tables import is_stored, job_dir, read_table, write_dataset

MAX_ITER = 100


def read_tensors(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Rows with a full 3 × 32 × 32 tensor and a label in 0..9; others go to ``rejects``."""
    images = read_table(spark, tables_dir, "images")
    checked = images.withColumn("reason", classify.rejection_reason("pixels", "label"))
    if rejects is not None:
        write_dataset(checked.where(F.col("reason").isNotNull()).select("image_id", "split", "label", "reason"), rejects, mode="overwrite")
    return checked.where(F.col("reason").isNull()).select("image_id", "split", "label", "pixels")


def image_tensor_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image tensors that pass the shape check; rejected rows are stored with their reason."""
    return read_tensors(spark, tables_dir, job_dir(spark, "image_rejects", tables_dir, fresh=True))


def normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tensors(spark, tables_dir).select("image_id", "split", "label", classify.normalize_tensor("pixels").alias("pixels"))


def image_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intensities scaled to [0, 1] and standardized with mean 0.5 and std 0.5 per channel."""
    return normalized(spark, tables_dir).select("image_id", "label", "pixels")


def image_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows passing the shape check per (split, label)."""
    images = read_table(spark, tables_dir, "images")
    ok = F.col("pixels").isNotNull() & (F.size("pixels") == classify.tensor_size())
    return images.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(ok, F.lit(False)).cast("long")).alias("valid")
    )


def _model_dir(spark, tables_dir):
    return job_dir(spark, "image_classifier", tables_dir)


def train_classifier(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER):
    """Fit on the training images, save the model, return (model, summary row)."""
    train = normalized(spark, tables_dir).where(F.col("split") == "train").cache()
    model = classify.fit_classifier(train, max_iter=max_iter)
    model.write().overwrite().save(f"{_model_dir(spark, tables_dir)}/model")
    probs = classify.class_probabilities(model, train)
    summary = probs.agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(classify.row_cross_entropy("probs", "label")).alias("train_loss")
    ).select(F.col("n_train").cast("long"), F.col("train_loss").cast("double"), F.lit(model.summary().totalIterations).cast("int").alias("epochs"))
    out = summary.collect()
    train.unpersist()
    return model, spark.createDataFrame(out, summary.schema)


def image_classifier_train(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Train the classifier on the training images; one row of size, loss and iterations."""
    return train_classifier(spark, tables_dir, max_iter)[1]


def image_classifier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, and cross-entropy, for every test image from the saved classifier; accuracy and
    mean loss are stored as metric rows."""
    path = f"{_model_dir(spark, tables_dir)}/model"
    stored = is_stored(spark, path)
    model = MultilayerPerceptronClassificationModel.load(path) if stored else train_classifier(spark, tables_dir)[0]
    test = normalized(spark, tables_dir).where(F.col("split") == "test")
    probs = classify.class_probabilities(model, test)
    scored = probs.select("image_id", "label", classify.argmax_class("probs").alias("prediction"),
                          classify.row_cross_entropy("probs", "label").alias("loss"))
    out = job_dir(spark, "image_scores", tables_dir, fresh=True)
    write_dataset(scored, f"{out}/scores", mode="overwrite")
    stored = spark.read.parquet(f"{out}/scores")
    report = stored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"), F.avg("loss").alias("loss"))
    write_dataset(metric_rows(report, ["accuracy", "loss"]), f"{out}/metrics", mode="overwrite")
    return stored


def periodic_weights(batch: np.ndarray) -> np.ndarray:
    """A fixed linear model for trying out batch scoring: weight ((i + 1)(c + 1) mod 13) - 6 of value i for class c."""
    i, c = np.arange(1, batch.shape[1] + 1), np.arange(1, classify.N_CLASSES + 1)
    return batch.astype(np.float64) @ (np.outer(i, c) % 13 - 6.0)


def score_with_model(spark: SparkSession, images: DataFrame, predict: Callable[[np.ndarray], np.ndarray], out: str,
                     batch_size: int = 256, tolerance: float = 0.001) -> DataFrame:
    """Class and score of every usable image, labelled or not, by a caller's model; stored under ``out``.

    ``predict`` maps a batch of normalized arrays to ten scores each.  Scores within ``tolerance`` of the largest count
    as equal and the lowest class wins, so the batch an image is scored in makes no difference.  The accuracy over
    labelled test images is stored beside the scores.
    """
    usable = images.where(classify.usable_tensor("pixels")).withColumn("pixels", classify.normalize_tensor("pixels"))
    scored = usable.select("image_id", "split", "label", classify.score_batches("pixels", predict, batch_size=batch_size).alias("scores"))
    scored = scored.withColumn("prediction", classify.first_near_best("scores", tolerance))
    write_dataset(scored.select("image_id", "split", "label", "prediction", F.get("scores", F.col("prediction")).alias("score")), f"{out}/scores", mode="overwrite")
    stored = spark.read.parquet(f"{out}/scores")
    report = stored.where("split = 'test' AND label IS NOT NULL").agg(accuracy("label", "prediction").alias("accuracy"))
    write_dataset(metric_rows(report, ["accuracy"]), f"{out}/metrics", mode="overwrite")
    return stored


def image_caller_model_score(spark: SparkSession, tables_dir: str, predict: Callable[[np.ndarray], np.ndarray] = periodic_weights) -> DataFrame:
    """All usable images scored with the caller's model."""
    return score_with_model(spark, read_table(spark, tables_dir, "images"), predict, job_dir(spark, "image_caller_scores", tables_dir, fresh=True))
