"""threatlens: security analytics on Apache Spark.

Consolidates incident, event and attack-session tables into partitioned
Parquet, normalizes JSON security logs in batch or as a stream, computes the
dashboard's KPIs, trends, rankings and live-feed metrics, and trains and
evaluates MLlib classifiers for attack type and outcome. Every operator is a
DataFrame-in, DataFrame-out function; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
