"""Stopping distance on speed (``brake_tests``): least squares with a seeded 80/20 split.

The split orders runs by the md5 digest of ``"<seed>:" + run_label`` (then the label) and
takes the first floor(0.8·n) as training rows, so the scoring run re-derives exactly the
same sides from the data alone; held-out rows are the complement by row identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import regression
from basketry.operators.sampling import label_random
from basketry.sources.tables import is_stored, job_dir, read_csv, read_table, write_dataset

SEED = 1234
TRAIN_RATIO = 0.8


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Braking runs with a measured distance."""
    return read_table(spark, tables_dir, "brake_tests").where(F.col("dist").isNotNull())


def split_runs(df: DataFrame, key: str = "run_label", ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    """Add ``side``: ``train`` for the first floor(ratio·n) rows in seeded md5 order, else ``test``."""
    return label_random(df, key, ratio, seed)


def brake_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of distance on speed over all runs, with correlation and RMSE."""
    return regression.fit_linear(runs(spark, tables_dir), "speed", "dist")


def _model_dir(spark: SparkSession, tables_dir: str, ratio: float, seed: int) -> str:
    """Folder of the coefficients fitted on one split."""
    return job_dir(spark, f"brake_linear/ratio={ratio}/seed={seed}", tables_dir)


def fit_brake_model(spark: SparkSession, tables_dir: str, model_dir: str, ratio: float = TRAIN_RATIO, seed: int = SEED):
    """Fit on the training side and save the coefficients as a one-row model table."""
    sides = split_runs(runs(spark, tables_dir), ratio=ratio, seed=seed)
    coef = regression.fit_linear(sides.where(F.col("side") == "train"), "speed", "dist").select("slope", "intercept")
    write_dataset(coef, f"{model_dir}/model", mode="overwrite")
    row = spark.read.parquet(f"{model_dir}/model").first()
    return row["slope"], row["intercept"]


def score_brake_model(spark: SparkSession, tables_dir: str, model_dir: str, ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    """Re-derive the split and apply the saved coefficients to every run."""
    row = spark.read.parquet(f"{model_dir}/model").first()
    sides = split_runs(runs(spark, tables_dir), ratio=ratio, seed=seed)
    return regression.score_linear(sides, row["slope"], row["intercept"], "speed")


def brake_linear_job(spark: SparkSession, tables_dir: str, ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split, least-squares fit on training runs, train and test RMSE."""
    model_dir = _model_dir(spark, tables_dir, ratio, seed)
    slope, intercept = fit_brake_model(spark, tables_dir, model_dir, ratio, seed)
    scored = score_brake_model(spark, tables_dir, model_dir, ratio, seed)
    err2 = F.pow(F.col("dist") - F.col("fitted"), 2)
    return scored.agg(
        F.sum((F.col("side") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("side") == "test").cast("long")).alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("side") == "train", err2))).alias("rmse_train"),
        F.sqrt(F.avg(F.when(F.col("side") == "test", err2))).alias("rmse_test"),
    ).select("n_train", "n_test", F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"), "rmse_train", "rmse_test")


def brake_split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's side and fitted distance under the saved training coefficients."""
    model_dir = _model_dir(spark, tables_dir, TRAIN_RATIO, SEED)
    if not is_stored(spark, f"{model_dir}/model"):
        fit_brake_model(spark, tables_dir, model_dir)
    return score_brake_model(spark, tables_dir, model_dir).select("run_label", "side", "speed", "dist", "fitted")


def write_brake_csv(df: DataFrame, path: str) -> None:
    """Runs as CSV: a header whose first name is empty (the row label); only labels are quoted, a null is an empty field.

    Spark quotes all fields or only those that need it, so each line is put together here and written as one field.
    """
    label = F.concat(F.lit('"'), F.regexp_replace("run_label", '"', '\\\\"'), F.lit('"'))
    line = F.concat_ws(",", label, F.col("speed").cast("string"), F.coalesce(F.col("dist").cast("string"), F.lit("")))
    (df.select(line.alias(",speed,dist")).write.mode("overwrite")
     .option("header", True).option("sep", "\u0001").option("quote", "").csv(path))


def brake_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the runs as the regression recipe's CSV file and read them back with inferred types."""
    path = job_dir(spark, "brake_csv", tables_dir, fresh=True)
    write_brake_csv(read_table(spark, tables_dir, "brake_tests"), path)
    return read_csv(spark, path)
