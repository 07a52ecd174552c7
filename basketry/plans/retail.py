"""Jobs over the ingested store × week sales records (``store_weeks``).

Each job takes a Spark session and the directory that holds the source tables and returns a
lazy DataFrame; nothing is collected to the driver except small dictionaries and bucket
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import dates
from basketry.operators import encode, panel, profile, regression, reshape, rows, sampling
from basketry.sources.tables import job_dir, read_table, utc_timestamp, write_dataset

STORE_TYPES = ["A", "B", "C"]  # the declared store types
SPLIT_FRIDAY = "2012-01-27"  # last week of the training side
SALES_DRIVERS = ("storeSize", "temperature", "regionalFuelPrice", "markdown", "cpi", "unemployment", "isHoliday")


def _store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_weeks")


def retail_panel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly panel to model-ready rows: calendar parts, store-type index, lag, next and
    two-ahead sales, relative change; incomplete rows dropped."""
    p = panel.panel_rows(_store_weeks(spark, tables_dir))
    return panel.panel_features(p, trim="single")


def retail_panel_features_stepwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same features with rows dropped after each window step (later steps see only
    surviving rows)."""
    p = panel.panel_rows(_store_weeks(spark, tables_dir))
    return panel.panel_features(p, trim="stepwise")


def split_side(features: DataFrame, train_end: str = SPLIT_FRIDAY) -> DataFrame:
    """Label feature rows ``train`` (date <= train_end) or ``test``."""
    return sampling.label_by_time(features, "date", train_end)


def retail_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological train/test split of the feature rows at a fixed Friday."""
    return split_side(retail_panel_features(spark, tables_dir)).select("store", "date", "side")


def store_sales_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with the previous recorded week's sales, the gap and the change."""
    return panel.sales_change(panel.panel_rows(_store_weeks(spark, tables_dir)))


def store_week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing store-weeks between each store's first and last recorded week."""
    return panel.week_gaps(panel.panel_rows(_store_weeks(spark, tables_dir)))


def store_week_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full store × week grid between each store's first and last week: weekly sales where
    the panel has the week, nulls where it is missing, and a ``present`` flag."""
    return panel.fill_weeks(panel.panel_rows(_store_weeks(spark, tables_dir)), ["weeklySales"])


def panel_positional_shift(spark: SparkSession, tables_dir: str, offset: int = 45) -> DataFrame:
    """Sales shifted by a fixed number of rows over the table sorted by (date, store)."""
    return panel.positional_shift(panel.panel_rows(_store_weeks(spark, tables_dir)), offset)


def duplicate_store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that share (store, raw date text), numbered by (timestamp, _id)."""
    flat = panel.flat_records(_store_weeks(spark, tables_dir)).where(F.col("store").isNotNull())
    numbered = panel.number_duplicates(
        flat.select("store", "date", "_id", "timestamp", "weeklySales"), ["store", "date"], ["timestamp", "_id"],
        copy_key=["_id"],
    )
    return numbered.select("store", "date", "_id", "timestamp", "weeklySales", "seq", "group_size")


def store_weeks_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: records, late records, restated and changed (store, date) pairs."""
    return panel.late_arrivals(_store_weeks(spark, tables_dir))


def retail_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw week-date text with its parsed date, ISO text and row count."""
    counts = _store_weeks(spark, tables_dir).groupBy(F.col("_tenant.date").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parsed = dates.parse_date("raw")
    return counts.select("raw", parsed.alias("parsed"), dates.format_date(parsed).alias("iso"), "rows")


def retail_calendar_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week number and year of every parsed date under the iso, us and ordinal conventions."""
    d = (
        _store_weeks(spark, tables_dir)
        .select(dates.parse_date("_tenant.date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return d.select(
        "date",
        dates.iso_week("date").alias("iso_week"),
        F.year("date").alias("year_calendar"),
        dates.us_week("date").alias("us_week"),
        dates.us_year("date").alias("us_year"),
        dates.ordinal_week("date").alias("ordinal_week"),
    )


def trailing_window_filter(
    spark: SparkSession, tables_dir: str, now: str = "2012-10-27T00:00:00", minutes: int = 288_000
) -> DataFrame:
    """Records whose week date is at most ``minutes`` before ``now`` (inclusive lower bound)."""
    flat = panel.flat_records(_store_weeks(spark, tables_dir)).withColumn("parsed", dates.parse_date("date"))
    kept = rows.filter_trailing(flat.where(F.col("parsed").isNotNull()), "parsed", minutes, now, bounds="lower")
    return kept.select("_id", "store", "date", "parsed", "weeklySales")


def store_type_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct store types with row counts and frequency index (most frequent 0.0)."""
    sw = _store_weeks(spark, tables_dir).select(F.col("_tenant.storeType").alias("storeType"))
    return encode.category_dictionary(sw, "storeType").select("storeType", F.col("rows").cast("long"), "idx")


def store_type_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per declared store type for every record."""
    sw = _store_weeks(spark, tables_dir).select(
        "_id", F.col("_tenant.store").alias("store"), F.col("_tenant.storeType").alias("storeType")
    )
    return encode.one_hot(sw, "storeType", STORE_TYPES)


def store_weeks_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate records removed, the envelope included in the comparison."""
    return rows.distinct_rows(_store_weeks(spark, tables_dir))


def store_weeks_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields as flat leaf-named columns, envelope dropped."""
    return reshape.flatten_structs(reshape.drop_envelope(_store_weeks(spark, tables_dir)))


def store_weeks_rename_namespace(spark: SparkSession, tables_dir: str, new: str = "_retail_v2") -> DataFrame:
    """All records moved to another namespace struct, values untouched."""
    return reshape.rename_namespace(_store_weeks(spark, tables_dir), "_tenant", new)


def store_weeks_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and top-level column count of the sales dataset."""
    return profile.table_shape(_store_weeks(spark, tables_dir))


def store_weeks_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric payload field."""
    flat = panel.flat_records(_store_weeks(spark, tables_dir))
    return profile.describe_numeric(flat, list(panel.NUMERIC_PAYLOAD))


def store_weeks_scan_where(
    spark: SparkSession,
    tables_dir: str,
    store_lo: int = 10,
    store_hi: int = 60,
    t_lo: str = "2011-01-01T00:00:00",
    t_hi: str = "2012-01-01T00:00:00",
) -> DataFrame:
    """Records with store strictly inside (store_lo, store_hi) and ingestion time strictly
    inside (t_lo, t_hi); the comparisons are pushed into the Parquet scan."""
    s = F.col("_tenant.store")
    ts = F.col("timestamp")
    pred = (s > store_lo) & (s < store_hi) & (ts > utc_timestamp(t_lo)) & (ts < utc_timestamp(t_hi))
    return _store_weeks(spark, tables_dir).where(pred)


def sales_drivers_fit(spark: SparkSession, tables_dir: str, label: str = "weeklySales", drivers: tuple = SALES_DRIVERS) -> DataFrame:
    """Linear model of weekly sales on store, weather, price and economy columns; the coefficients are stored."""
    p = panel.panel_rows(_store_weeks(spark, tables_dir)).where(F.col("store").isNotNull())
    out = job_dir(spark, "sales_drivers", tables_dir, fresh=True)
    write_dataset(regression.fit_linear_terms(p.withColumn("isHoliday", F.col("isHoliday").cast("int")), label, list(drivers)), out)
    return spark.read.parquet(out)
