"""quarry: data-mining analyses as Spark DataFrame operators.

Every operator takes DataFrames and column names and returns a DataFrame; the
named reports in :mod:`quarry.plans` compose them over a folder of Parquet
tables.  Work runs on Spark executors; only small reduced results (moments,
small matrices, model parameters) ever reach the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
