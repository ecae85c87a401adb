"""tidewater: table, stream and model jobs expressed as Spark DataFrame plans.

Every public job takes a ``SparkSession`` and a folder of Parquet tables and
returns a lazy ``DataFrame``; the work runs on the cluster, and only bounded
results (levels, moments, model parameters) ever reach the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
