"""basketry: retail feature engineering, forecasting and recommendation jobs on Spark.

Everything is expressed as DataFrame transformations so that Catalyst can prune columns,
push filters into the Parquet scan and plan the shuffles.  Modules:

- ``basketry.sources``   reading and writing datasets, JSON ingestion, CSV, tensors, models
- ``basketry.functions`` Column-level helpers (dates, delimited lists, tensors)
- ``basketry.operators`` DataFrame -> DataFrame operators (panel windows, ranking, encoders,
                         recommenders, metrics, approximate summaries, models)
- ``basketry.plans``     named jobs of ``(spark, tables_dir)`` that read the source tables
- ``basketry.streaming`` Structured Streaming versions of the ingestion and interaction jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
