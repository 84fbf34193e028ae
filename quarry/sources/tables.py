"""Loading the Parquet tables of a data folder, as batches or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet``; ``columns`` narrows the scan's read schema."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``root`` as a file stream, in file arrival order.

    The table may be one Parquet file ``{name}.parquet`` or a folder of that
    name holding part files; new files in the folder are picked up by later
    micro-batches.  The schema is taken from the files present now.
    """
    path = table_path(root, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
